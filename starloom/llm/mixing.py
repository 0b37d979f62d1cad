"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker 1989).

Each source is a queue of documents, reshuffled on every pass. An entry's virtual finish time is
its source's cumulative word count at that entry, divided by the source's target. Sorting by finish
time interleaves the sources proportionally in every segment of the mix, not just overall. The mix
ends when the word budget is exhausted.

Running totals are computed over range-sorted blocks of narrow rows, so no source is ever collected
into a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.llm.rows import (
    document_key,
    select_documents_by_key,
    text_or_empty,
    temp_column_name,
)
from starloom.operators.joins import lookup
from starloom.operators.ordering import add_row_numbers, add_running_totals
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``schedule`` has a row for each ``position`` from 1 to ``length``."""

    documents: DataFrame
    members: DataFrame
    targets: DataFrame
    schedule: DataFrame
    length: int

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, and words used (``taken``)."""
        usage_counts = self.schedule.groupBy("row").count()
        members = lookup(self.members, self.targets, "queue", unique=True).join(
            usage_counts, "row", "left"
        )
        return members.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * zeroifnull("count")).alias("taken"),
            "key.source",
        )

    def in_order(self) -> DataFrame:
        """Return the mixed documents in schedule order, with all columns and including repeats.

        Rows with the same id, source and text are treated as interchangeable.
        """
        position_col = temp_column_name()
        selected_keys = self.schedule.select("key", col("position").alias(position_col))
        mixed = select_documents_by_key(
            self.documents, document_key("source"), selected_keys
        )
        # Positions are contiguous, so even range partitions need no sampling of the texts.
        num_partitions = get_shuffle_partitions(mixed.sparkSession)
        partition_id = expr(
            f"int(({position_col} - 1) * {num_partitions} div {max(self.length, 1)})"
        )
        return (
            mixed.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions(position_col)
            .drop(position_col)
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix weighted by ``source``, with a budget of ``budget_share`` times the input words.

    ``weights`` maps sources to weights; omitted sources are excluded. If it is a sequence, its
    weights are assigned round-robin to the sources in code point order, nulls last. Each target is
    capped at ``max_passes`` times its source's size, and the excess is redistributed by weight.

    Sizes are counts of words separated by ASCII whitespace. Null text has size 0, and documents of
    size 0 are skipped. Null is treated as a regular source, and duplicate rows and rows without
    an id count as separate documents. Ties in finish time go to the earlier source. The result is
    deterministic for a given seed, regardless of partitioning. Empty input produces an empty mix.
    """
    word_count = regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    members, input_metrics = materialize_with_metrics(
        documents.select(
            monotonically_increasing_id().alias("row"),
            document_key("source").alias("key"),
            _source_join_key(col("source")).alias("queue"),
            word_count.alias("size"),
        ),
        words=zeroifnull(F.sum("size")),
    )
    budget = round(budget_share * input_metrics["words"])
    targets = _allocate_targets(members, weights, budget, max_passes)
    entries = _compute_finish_times(members, targets, max_passes, seed)
    interleaved = add_running_totals(
        entries, ["finish", "queue"], position=lit(1), total=col("size")
    )
    schedule, schedule_metrics = materialize_with_metrics(
        interleaved.filter(col("total") <= budget).select(
            "position", "row", "key", "pass", "finish"
        ),
        length=count("*"),
    )
    return Mix(documents, members, targets, schedule, schedule_metrics["length"])


def _source_join_key(source: Column) -> Column:
    """Build a non-null join key that preserves the sort order of the sources, nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _allocate_targets(
    members: DataFrame, weights: Weights, budget: int, max_passes: int
) -> DataFrame:
    """Allocate targets by weighted water-filling until the budget is met or all are at capacity."""
    source_sizes = members.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = add_row_numbers(source_sizes, ["queue"], "place", start=0)
    weight = _source_weight(weights)
    capacity = col("source_size") * max_passes
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level >= capacity
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            target = least(weight * level, capacity.cast("double"))
            return sources.select("queue", "source_size", target.alias("target"))
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _source_weight(weights: Weights) -> Column:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative ones")
    if not isinstance(weights, Mapping):
        return get(lit(values), (col("place") % len(values)).cast("int"))
    source_keys = array(*[_source_join_key(lit(source)) for source in weights])
    return zeroifnull(
        try_element_at(map_from_arrays(source_keys, lit(values)), "queue")
    )


def _compute_finish_times(
    members: DataFrame, targets: DataFrame, max_passes: int, seed: int
) -> DataFrame:
    """Compute each document's virtual finish time for every pass its source's target may need.

    A single running total spans all queues; each queue then subtracts its starting offset.
    """
    num_passes = least(floor(col("target") / col("source_size")) + 1, lit(max_passes))
    queued_words = col("passes") * col("source_size")
    queues = targets.filter("target > 0").withColumn("passes", num_passes)
    queues = add_running_totals(queues, ["queue"], through=queued_words)
    queues = queues.select(
        "queue", "target", "passes", (col("through") - queued_words).alias("before")
    )

    entries = lookup(
        members.filter("size > 0"), materialize(queues), "queue", unique=True
    )
    entries = entries.withColumn("pass", explode(sequence(lit(1), "passes")))
    entries = entries.withColumn("draw", xxhash64(lit(seed), "pass", "key"))
    with_totals = add_running_totals(
        entries, ["before", "pass", "draw", "row"], sent=col("size")
    )
    return with_totals.selectExpr(
        "row", "key", "queue", "size", "pass", "(sent - before) / target AS finish"
    )
