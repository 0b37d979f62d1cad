"""Test operators against brute-force results on both the small-table and large-table code paths."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from starloom.operators import checks, similarity
from starloom.operators.calendar import daily_active_totals
from starloom.operators.cooccurrence import find_frequent_pairs
from starloom.operators.graph import connected_components
from starloom.operators.joins import join_in_tiles, lookup
from starloom.operators.ordering import (
    add_lead_value,
    add_row_numbers,
    add_running_totals,
)
from starloom.operators.quantiles import compute_lower_medians, add_quantile_scores
from starloom.operators.similarity import find_similar_text_pairs
from starloom.operators.versions import (
    as_of_lookup,
    latest_per_key,
    build_validity_intervals,
)
from starloom.sources.scratch import materialize
from starloom.sources.tables import create_literal_df
from tests.support import to_multiset, get_physical_plan, settings


@pytest.fixture
def chance():
    return random.Random(1)


@pytest.fixture
def grouped(chance):
    """Return (group, value) pairs with a hot key, a null key, null values and many duplicates."""
    groups = ["hot"] * 8 + [None] * 2 + list("abcdefgh")
    values = [None, 5, 5, 5, *range(-3, 9)]
    return [(chance.choice(groups), chance.choice(values)) for _ in range(300)]


def nulls_first(value):
    return value is not None, value


def sorted_groups(rows):
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    return {group: sorted(values, key=nulls_first) for group, values in groups.items()}


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_consecutive_in_sort_order(spark, either_path, grouped):
    numbered_df = add_row_numbers(
        create_literal_df(spark, grouped, "g string, v int"), ["g", "v"], "n", 7
    )
    sorted_rows = sorted(grouped, key=lambda row: tuple(map(nulls_first, row)))
    assert to_multiset(numbered_df) == to_multiset(
        (n, *row) for n, row in enumerate(sorted_rows, start=7)
    )


def test_running_totals_reset_per_group(spark, either_path, grouped):
    df = create_literal_df(spark, grouped, "g string, v int")
    totals_df = add_running_totals(
        df, ["v"], within=["g"], place=lit(1), so_far=col("v")
    )
    assert to_multiset(totals_df) == to_multiset(
        (group, value, row_number, sum(x or 0 for x in values[:row_number]))
        for group, values in sorted_groups(grouped).items()
        for row_number, value in enumerate(values, start=1)
    )


def test_running_totals_without_partition_keys(spark, either_path, grouped):
    values = sorted((value for _, value in grouped if value is not None), reverse=True)
    df = create_literal_df(spark, list(zip(values)), "v int")
    totals_df = add_running_totals(df, [desc("v")], so_far=col("v"))
    assert to_multiset(totals_df) == to_multiset(
        zip(values, itertools.accumulate(values))
    )


def test_lead_value_crosses_block_boundaries(spark, either_path, grouped):
    lead_df = add_lead_value(
        create_literal_df(spark, grouped, "g string, v int"), ["g"], ["v"], "v", "n"
    )
    assert to_multiset(lead_df) == to_multiset(
        (group, *pair)
        for group, values in sorted_groups(grouped).items()
        for pair in zip(values, [*values[1:], None])
    )


def test_running_totals_spread_duplicate_rows_across_partitions(spark, at_scale):
    duplicates_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "sign(id + 1) AS g", "sign(id + 2) AS v"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        ranked_df = add_running_totals(duplicates_df, ["v"], within=["g"], place=lit(1))
        assert largest_partition_share(ranked_df.filter("place > 0")) < 0.25
        assert ranked_df.selectExpr("count(DISTINCT place)", "max(place)").first() == (
            20_000,
            20_000,
        )


def test_lookup_is_a_left_join(spark, either_path):
    left_keys = (
        ["rows"] * 30
        + ["both"] * 8
        + ["table"] * 2
        + ["lost"] * 9
        + [None] * 9
        + ["one", "no"]
    )
    right_keys = (
        ["rows"] * 2
        + ["both"] * 9
        + ["table"] * 30
        + ["unused"] * 9
        + [None] * 9
        + ["one"]
    )
    left_rows = list(enumerate(left_keys))
    right_rows = list(enumerate(right_keys))
    joined_df = lookup(
        create_literal_df(spark, left_rows, "id int, k string"),
        create_literal_df(spark, right_rows, "found int, k string"),
        "k",
    )
    assert to_multiset(joined_df) == to_multiset(
        (left_id, key, match_id)
        for left_id, key in left_rows
        for match_id in [
            right_id for right_id, right_key in right_rows if key and right_key == key
        ]
        or [None]
    )


def test_lookup_handles_skew_on_either_side(spark, at_scale):
    skewed_df = spark.range(0, 30_000, 1, 32).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "id AS many"
    )
    uniform_df = spark.range(0, 30_000, 1, 32).selectExpr("id AS k", "id AS one")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_partition_share(lookup(skewed_df, uniform_df, "k")) < 0.15
        assert largest_partition_share(lookup(uniform_df, skewed_df, "k")) < 0.15


def test_lookup_handles_skewed_right_side_when_left_side_is_small(spark, at_scale):
    small_df = spark.range(300).toDF("k")
    skewed_df = spark.range(0, 30_000, 1, 32).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id AS many"
    )
    conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "10k",
    }
    with settings(spark, conf):
        assert lookup(small_df, skewed_df, "k").count() == 10_299
        assert largest_partition_share(lookup(small_df, skewed_df, "k")) < 0.15


def test_tiled_join_handles_skew_on_both_sides(spark):
    left_df = spark.range(600).selectExpr("if(id % 3 = 0, 0, id) AS k", "id AS a")
    right_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS k", "id AS b"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_in_tiles(left_df, right_df, ["k"], tile_rows=20)
        assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "k"))
        assert largest_partition_share(joined_df) < 0.1


def test_similarity_join_handles_skew_from_placeholder_name(spark, monkeypatch):
    joined_dfs = []
    monkeypatch.setattr(
        similarity,
        "join_in_tiles",
        lambda *args: joined_dfs.append(join_in_tiles(*args)) or joined_dfs[-1],
    )
    name_expr = "if(id % 3 = 0, 'UNKNOWN', left(md5(string(id)), 9)) AS text"
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        pairs_df = find_similar_text_pairs(
            spark.range(4500).selectExpr("'one' AS block", name_expr, "id"), 1
        )
        assert pairs_df.filter("edits = 0").count() == 1500 * 1499 // 2
        assert largest_partition_share(joined_dfs[-1]) < 0.15


def test_as_of_lookup_replicates_versions_only_for_years_with_sales(spark, monkeypatch):
    materialized_counts = []
    monkeypatch.setattr(
        "starloom.operators.versions.materialize",
        lambda df: materialized_counts.append(df.count()) or df,
    )
    history_df = spark.range(100).selectExpr(
        "id AS k", "DATE '2020-05-05' AS since", "id AS cost"
    )
    sales_df = spark.range(100).selectExpr(
        "id AS k", "make_date(2020 + id, 6, 1) AS day"
    )
    joined_df = as_of_lookup(sales_df, history_df, "k", "day", "since", ["cost"])
    assert joined_df.filter("cost = k").count() == 100 and materialized_counts == [
        100 + 99
    ]


def test_lookup_broadcasts_only_within_the_threshold(spark):
    small_df = spark.range(10).toDF("k")
    large_df = spark.range(50_000).selectExpr("id AS k", "-id AS v")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "LeftOuter, BuildRight" in get_physical_plan(
            lookup(large_df, small_df, "k")
        )
        assert "LeftOuter, BuildRight" not in get_physical_plan(
            lookup(small_df, large_df, "k")
        )
        assert to_multiset(lookup(small_df, large_df, "k")) == to_multiset(
            (k, -k) for k in range(10)
        )


def test_latest_per_key_prefers_non_null_dates_and_drops_null_keys(spark):
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    records = [
        (1, "a", january),
        (1, "c", february),
        (1, "b", february),
        (1, "a", None),
        (2, "only", None),
        (None, "keyless", february),
    ]
    latest_df = latest_per_key(
        create_literal_df(spark, records, "id int, v string, d date"), ["id"], "d"
    )
    assert to_multiset(latest_df) == to_multiset(
        [(1, "b", february), (2, "only", None)]
    )


def test_validity_interval_ends_the_day_before_next_version(spark, either_path):
    first, second = date(2020, 1, 1), date(2020, 3, 1)
    versions_df = create_literal_df(
        spark, [("x", second), ("x", first), ("y", first)], "k string, s date"
    )
    expected = [
        ("x", first, date(2020, 2, 29)),
        ("x", second, None),
        ("y", first, None),
    ]
    assert to_multiset(
        build_validity_intervals(versions_df, ["k"], "s", "e")
    ) == to_multiset(expected)


def test_as_of_lookup_selects_latest_effective_version(spark, either_path, chance):
    def make_random_row(row_id):
        day = date(2020, 12, 31) + timedelta(
            days=chance.choice([0, 1, chance.randrange(1500)])
        )
        return (
            chance.choice(["a", "a", "b", None]),
            chance.choice([day] * 9 + [None]),
            row_id,
        )

    rows = [make_random_row(n) for n in range(150)]
    versions = [make_random_row(n) for n in range(25)]

    def find_expected_version(key, day):
        candidates = [
            (s, v)
            for k, s, v in versions
            if key and day and s and k == key and s <= day
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_lookup(
        create_literal_df(spark, rows, "k string, d date, id int"),
        create_literal_df(spark, versions, "k string, s date, v int"),
        key="k",
        date="d",
        start="s",
        preference=[desc("v")],
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, *find_expected_version(*row[:2])) for row in rows
    )


def test_lower_medians(spark, either_path, grouped):
    non_null_rows = [row for row in grouped if None not in row]
    medians_df = compute_lower_medians(
        create_literal_df(spark, non_null_rows, "g string, v int"), ["g"], "v"
    )
    assert to_multiset(medians_df) == to_multiset(
        (group, len(values), values[0], values[(len(values) - 1) // 2], values[-1])
        for group, values in sorted_groups(non_null_rows).items()
    )


@pytest.mark.parametrize("size", [1, 7, 100])
def test_quantile_scores_count_strictly_lower_values(spark, chance, size):
    values = [chance.choice([3, chance.randrange(-20, 20)]) for _ in range(size)]
    df = create_literal_df(spark, list(zip(values)), "v int")
    scored_df = add_quantile_scores(df, {"up": col("v"), "down": -col("v")}, 5)
    assert to_multiset(scored_df) == to_multiset(
        (
            v,
            1 + 5 * sum(w < v for w in values) // size,
            1 + 5 * sum(w > v for w in values) // size,
        )
        for v in values
    )


def test_daily_active_totals_include_start_and_exclude_stop(spark):
    days = [date(2024, 2, 27) + timedelta(days=n) for n in range(6)]
    intervals = [
        (days[0], days[2], 5),
        (days[1], days[2], None),
        (days[3], days[5], -2),
        (days[4], days[1], 9),
        (None, days[1], 9),
    ]
    totals_df = daily_active_totals(
        create_literal_df(spark, intervals, "start date, stop date, amount int")
    )
    assert to_multiset(totals_df) == to_multiset(zip(days, [5, 5, 0, -2, -2, 0]))


def test_connected_components_on_path_star_and_random_graphs(spark, chance):
    path_nodes = chance.sample(range(300), 300)
    edges = list(itertools.pairwise(path_nodes)) + [
        (1500, leaf) for leaf in range(1400, 1600)
    ]
    edges += [
        (chance.randrange(2000, 2200), chance.randrange(2000, 2200)) for _ in range(130)
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    roots_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert to_multiset(roots_df) == to_multiset(
        (n, min(nodes)) for n, nodes in components.items() if n != min(nodes)
    )


@pytest.mark.parametrize("min_baskets, part_size", [(3, 256), (3, 4), (2, 7), (1, 7)])
def test_frequent_pairs_are_exact_for_any_part_size(
    spark, chance, min_baskets, part_size
):
    sizes = [1, 2, 3, 4] * 15 + [9, 9, 14, 20, 30]
    baskets = [sorted(chance.sample(range(30), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    df = create_literal_df(spark, basket_items, "basket int, item int")
    assert to_multiset(find_frequent_pairs(df, min_baskets, part_size)) == to_multiset(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_frequent_pairs_count_large_baskets_without_enumerating_all_pairs(spark):
    large_df = spark.range(200_000).selectExpr(
        "explode(array(0, 1)) AS basket", "id AS item"
    )
    small_df = create_literal_df(
        spark, [(2, 5), (2, 9), (3, 5), (3, -1)], "basket int, item bigint"
    )
    assert to_multiset(
        find_frequent_pairs(materialize(large_df.union(small_df)), 3)
    ) == to_multiset([(5, 9, 3)])


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def test_similar_text_pairs_match_brute_force(spark, either_path, chance):
    def make_random_word():
        return "".join(chance.choices("abéè😀", k=chance.randrange(1, 8)))

    records = [
        (chance.choice("xy"), make_random_word(), chance.randrange(90))
        for _ in range(120)
    ]
    min_edits = {}
    for (block_a, text_a, a), (block_b, text_b, b) in itertools.permutations(
        records, 2
    ):
        if (
            block_a == block_b
            and a < b
            and (edits := edit_distance(text_a, text_b)) <= 2
        ):
            min_edits[a, b] = min(edits, min_edits.get((a, b), edits))
    pairs_df = find_similar_text_pairs(
        create_literal_df(spark, records, "block string, text string, id int"), 2
    )
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, edits) for pair, edits in min_edits.items()
    )


def test_similar_text_pairs_compare_long_strings_without_truncation(spark):
    base_text, long_text = "ab" * 31, "ab" * 20_000
    texts = [
        base_text,
        f"x{base_text}y",
        f"x{base_text}yzé",
        long_text,
        f"{long_text[1:]}é",
        f"{long_text[:-3]}xyz",
    ]
    records = [("block", text, row_id) for row_id, text in enumerate(texts)]
    pairs_df = find_similar_text_pairs(
        create_literal_df(spark, records, "block string, text string, id int"), 2
    )
    assert to_multiset(pairs_df) == to_multiset([(0, 1, 2), (1, 2, 2), (3, 4, 2)])


def test_padding_check_finds_leading_and_optionally_trailing_spaces(spark):
    names_df = create_literal_df(
        spark, list(zip([" a", "b ", "  ", "\tc", "d", None])), "n string"
    )
    assert to_multiset(checks.find_padded_values(names_df, "n")) == to_multiset(
        [(" a",)]
    )
    assert to_multiset(
        checks.find_padded_values(names_df, "n", trailing=True)
    ) == to_multiset(zip([" a", "b ", "  "]))
