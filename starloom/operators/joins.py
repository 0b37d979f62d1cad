"""Skew-aware joins that broadcast small tables and otherwise salt hot keys."""

import functools
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from starloom.operators.sizing import (
    fits_broadcast,
    find_hot_keys,
    hot_keys_of_each,
    materialize_if_shuffled,
)
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize

TILE_ROWS = 256
# At this many keys, the largest ``mark_bloom_matches`` filter has a false positive rate of about 1/6.
MAX_BLOOM_KEYS = 1 << 24

_SALT = "_salt"
_MATCHED = "_matched"
_MAX_SALTS = 2048
_KEYS_PER_WORD = 4
_MAX_BLOOM_WORDS = 1 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    condition: Column | None = None,
    unique: bool = False,
) -> DataFrame:
    """Left join ``rows`` to the lookup ``table`` using the join keys in ``on``.

    Unmatched rows are kept, null keys never match, and multiple matches produce multiple rows.
    ``condition`` is an additional join predicate. List the highest-cardinality column first in
    ``on``, since only that column is checked for hot keys. Set ``unique`` if the table's keys
    are known to be unique, to skip its skew check.
    """
    return lookup_all(rows, [(table, on)], condition, unique)


def lookup_all(
    rows: DataFrame,
    tables: Iterable[tuple[DataFrame, str | Sequence[str]]],
    condition: Column | None = None,
    unique: bool = False,
) -> DataFrame:
    """Apply several (table, join keys) lookups, sampling ``rows`` only once to find all hot keys."""
    join_specs = []
    for table, on in tables:
        table = table if unique else materialize_if_shuffled(table)
        join_specs.append(
            (table, [on] if isinstance(on, str) else list(on), fits_broadcast(table))
        )
    skew_check_cols = [
        keys[0] for _, keys, can_broadcast in join_specs if not can_broadcast
    ]
    source = materialize_if_shuffled(rows) if skew_check_cols else rows
    is_large_source = bool(skew_check_cols) and not fits_broadcast(source)
    hot_keys_by_col = (
        dict(zip(skew_check_cols, hot_keys_of_each(source, skew_check_cols)))
        if is_large_source
        else {}
    )

    enriched = source
    for table, keys, can_broadcast in join_specs:
        if can_broadcast:
            enriched = _left_join(enriched, broadcast(table), keys, condition)
            continue
        if not is_large_source:
            table = table.join(broadcast(source.select(*keys).distinct()), keys, "semi")
        # A row replicated to every salt is only guaranteed a match in a plain single-key equi-join.
        check_table_skew = not unique and len(keys) == 1 and condition is None
        table_hot_keys = find_hot_keys(table, keys[0]) if check_table_skew else {}
        source_hot_keys = hot_keys_by_col.get(keys[0], {})
        enriched = _salted_join(
            enriched, table, keys, condition, source_hot_keys, table_hot_keys
        )
    return enriched


def join_in_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames of distinct rows on keys that may be skewed on both sides.

    On each side, a skewed key's rows are split into parts of about ``tile_rows`` rows. The pairs
    of parts (tiles) are then distributed across all tasks.
    """
    left = materialize_if_shuffled(left)
    right = materialize_if_shuffled(right)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    part_counts = tagged_keys.groupBy(*keys).agg(
        expr(f"ceil(count_if(_left) / {tile_rows}) AS _left_parts"),
        expr(f"ceil(count_if(NOT _left) / {tile_rows}) AS _right_parts"),
    )
    skewed_keys = materialize(
        part_counts.filter("greatest(_left_parts, _right_parts) > 1")
    )
    tile_keys = [*keys, "_left_part", "_right_part"]

    def partition_by_tile(
        df: DataFrame, part_col: str, other_part_col: str
    ) -> DataFrame:
        replicated = lookup(df, skewed_keys, keys, unique=True).select(
            *df.columns,
            pmod(xxhash64(*df.columns), expr(f"greatest({part_col}s, 1)")).alias(
                part_col
            ),
            expr(
                f"explode(sequence(0L, greatest({other_part_col}s, 1) - 1)) AS {other_part_col}"
            ),
        )
        # An explicit partition count stops AQE from coalescing these small inputs to a large join output.
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        )

    left_tiled = partition_by_tile(left, "_left_part", "_right_part")
    right_tiled = partition_by_tile(right, "_right_part", "_left_part")
    return left_tiled.join(right_tiled, tile_keys).drop("_left_part", "_right_part")


def mark_matches(
    rows: DataFrame, key: Column, reference_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if ``key`` is in ``reference_keys``, a single column of unique values."""
    flagged_keys = reference_keys.toDF("_known_key").withColumn(flag_col, lit(True))
    marked = lookup(
        rows.withColumn("_known_key", key), flagged_keys, "_known_key", unique=True
    )
    return marked.withColumn(flag_col, col(flag_col).isNotNull()).drop("_known_key")


def split_by_bloom_filter(
    rows: DataFrame, key: Column, reference_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using ``mark_bloom_matches``."""
    marked = mark_bloom_matches(rows, key, reference_keys, "_likely")
    return marked.filter("_likely").drop("_likely"), marked.filter("NOT _likely").drop(
        "_likely"
    )


def mark_bloom_matches(
    rows: DataFrame, key: Column, reference_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if ``key`` may be in the single-column ``reference_keys``.

    ``rows`` is not shuffled. Uses a Bloom filter of at most 8 MB, in which each key sets three bits
    of one word. False positives increase as the filter fills, but there are no false negatives.
    """
    num_words = min(reference_keys.count() // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)
    # Cast to a common type, because equal numbers of different widths hash differently.
    common_type = rows.select(key).union(reference_keys).schema[0].dataType

    def build_bloom_columns(value: Column) -> dict[str, Column]:
        hashed = xxhash64(value.cast(common_type))
        shifts = [
            shiftrightunsigned(hashed, offset).bitwiseAND(63) for offset in (46, 52, 58)
        ]
        a, b, c = (
            call_function("shiftleft", expr("1L"), shift.cast("int"))
            for shift in shifts
        )
        return {"_word": pmod(hashed, num_words), "_bits": a.bitwiseOR(b).bitwiseOR(c)}

    entries = reference_keys.withColumns(
        build_bloom_columns(col(reference_keys.columns[0]))
    )
    bloom_filter = materialize(
        entries.groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )
    probed = _left_join(
        rows.withColumns(build_bloom_columns(key)),
        broadcast(bloom_filter),
        ["_word"],
        None,
    )
    return probed.select(
        *rows.columns, expr("(zeroifnull(_set) & _bits) = _bits").alias(flag_col)
    )


def split_by_match(
    rows: DataFrame, key: Column, reference_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into matched and unmatched rows using ``mark_matches``."""
    marked = mark_matches(rows, key, reference_keys, "_known")
    return marked.filter("_known").drop("_known"), marked.filter("NOT _known").drop(
        "_known"
    )


def mark_orphan_keys(rows: DataFrame, **checks: tuple[Column, DataFrame]) -> DataFrame:
    """Add a flag column per check, true if its key is null or missing from its reference keys.

    Reference keys are a single column of unique values. Best suited to keys that nearly all match:
    only distinct keys are checked, and ``rows`` is joined to the resulting orphans, which avoids
    shuffling it as long as there are few of them.
    """
    rows = materialize_if_shuffled(rows)
    keys = {f"_{name}_key": key for name, (key, _) in checks.items()}
    tables = []
    for key_col, (name, (key, reference_keys)) in zip(keys, checks.items()):
        orphan_keys = filter_unmatched(
            rows.select(key.alias(key_col)).distinct(), key_col, reference_keys
        )
        tables.append((materialize(orphan_keys.withColumn(name, lit(True))), key_col))
    flags = {
        name: isnotnull(name) | isnull(key_col) for key_col, name in zip(keys, checks)
    }
    return (
        lookup_all(rows.withColumns(keys), tables, unique=True)
        .withColumns(flags)
        .drop(*keys)
    )


def filter_unmatched(
    aggregated: DataFrame, key: str, reference_keys: DataFrame
) -> DataFrame:
    """Return the aggregated rows whose ``key`` is null or not in the single-column ``reference_keys``.

    Avoids an anti join, which Spark would push below the aggregation, sending all of a hot key's
    rows to one task.
    """
    flagged_keys = reference_keys.toDF(key).withColumn(_MATCHED, lit(True))
    return (
        _left_join(aggregated, flagged_keys, [key], None)
        .filter(isnull(_MATCHED))
        .drop(_MATCHED)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    condition: Column | None,
    source_hot_keys: Mapping,
    table_hot_keys: Mapping,
) -> DataFrame:
    """Left join, salting each hot key's larger side and replicating its smaller side to every salt."""
    larger_in_table = {
        key
        for key, count in table_hot_keys.items()
        if key is not None and count > source_hot_keys.get(key, 0)
    }
    larger_in_source = source_hot_keys.keys() - larger_in_table
    if not larger_in_source and not larger_in_table:
        return _left_join(rows, table, keys, condition)

    num_salts = min(4 * get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    key = col(keys[0])
    hot_in_source = _null_safe_isin(key, larger_in_source)
    hot_in_table = _null_safe_isin(key, larger_in_table)

    def add_salt(df: DataFrame, salt_when: Column, replicate_when: Column) -> DataFrame:
        # Salting by input partition id splits even identical rows and is stable across task retries.
        partition_salt = array(spark_partition_id() % num_salts)
        all_salts = sequence(lit(0), lit(num_salts - 1))
        salts = (
            when(salt_when, partition_salt)
            .when(replicate_when, all_salts)
            .otherwise(array(lit(0)))
        )
        return df.withColumn(_SALT, salts).withColumn(_SALT, explode(_SALT))

    joined = _left_join(
        add_salt(
            rows, salt_when=hot_in_source | key.isNull(), replicate_when=hot_in_table
        ),
        add_salt(
            table.withColumn(_MATCHED, lit(True)),
            salt_when=hot_in_table,
            replicate_when=hot_in_source,
        ),
        [*keys, _SALT],
        condition,
    )
    return joined.filter(col(_MATCHED) | ~hot_in_table).drop(_SALT, _MATCHED)


def _null_safe_isin(key: Column, values: Collection) -> Column:
    return key.isNotNull() & key.isin([value for value in values if value is not None])


def _left_join(
    rows: DataFrame, table: DataFrame, keys: list[str], condition: Column | None
) -> DataFrame:
    key_aliases = {key: f"_their_{key}" for key in keys}
    keys_equal = expr(
        " AND ".join(
            f"`{left_key}` = `{right_key}`"
            for left_key, right_key in key_aliases.items()
        )
    )
    join_condition = keys_equal if condition is None else keys_equal & condition
    return rows.join(
        table.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())
