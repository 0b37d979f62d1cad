"""Replay stored feeds and extracts as incoming files, for backfills and test runs."""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.extracts import deliver_extracts, stage_extracts
from starloom.sources.filesystem import FileSystem
from starloom.sources.scratch import scratch_path
from starloom.streaming.batches import read_feed, await_jobs

DEFAULT_DELIVERY_COUNT = 3

Job = Callable[..., StreamingQuery]


def replay_feeds(
    start_query: Job,
    feeds: Mapping[str, DataFrame],
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Run a job over stored feeds, keyed by name. ``start_query`` receives one stream per feed.

    The job stops after each delivery and resumes from its checkpoint for the next. Rows are
    assigned to deliveries round-robin to simulate worst-case ordering: duplicates and lines of
    the same order arrive separately, and older records arrive after newer ones.
    """
    spark = next(iter(feeds.values())).sparkSession
    input_dirs = {name: scratch_path(spark, name) for name in feeds}
    for _ in zip(
        *(_deliver(df, input_dirs[name], delivery_count) for name, df in feeds.items())
    ):
        await_jobs(
            [
                start_query(
                    *(
                        read_feed(spark, input_dir, name)
                        for name, input_dir in input_dirs.items()
                    )
                )
            ]
        )


def _deliver(df: DataFrame, input_dir: str, delivery_count: int) -> Iterator[None]:
    """Split ``df`` into deliveries and move one into ``input_dir`` on each iteration."""
    deliveries_df = df.withColumn(
        "delivery", pmod(monotonically_increasing_id(), delivery_count)
    )
    deliveries_df.write.partitionBy("delivery").parquet(f"{input_dir}/_incoming")
    fs = FileSystem(df.sparkSession.sparkContext, input_dir)
    for delivery in range(delivery_count):
        staging_path = f"{input_dir}/_incoming/delivery={delivery}"
        if fs.exists(staging_path):
            fs.rename(staging_path, f"{input_dir}/delivery-{delivery}")
        yield


def replay_extracts(
    start_queries: Callable[[str], list[StreamingQuery]],
    lines_df: DataFrame,
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Run jobs over archived extracts, delivering the files to a source folder in batches."""
    source_dir = scratch_path(lines_df.sparkSession, "source")
    stage_extracts(lines_df, source_dir, pmod(xxhash64("file_name"), delivery_count))
    for delivery in range(delivery_count):
        deliver_extracts(lines_df.sparkSession, source_dir, delivery)
        await_jobs(start_queries(source_dir))
