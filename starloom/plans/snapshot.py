"""Input data access for the predefined queries."""

from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.plans.audit import now
from starloom.plans.gold import DerivedStarSchema, PublishedStarSchema
from starloom.plans.silver import clean_layer
from starloom.session import run_in_parallel
from starloom.sources.extracts import write_extracts
from starloom.sources.scratch import scratch_path
from starloom.sources.warehouse import Layer, Warehouse

# The as-of timestamp for queries over raw tables, fixed so that results are reproducible.
SNAPSHOT_TIME = datetime(2025, 1, 1)


class Snapshot:
    """A data folder exposed as the ``bronze``, ``silver`` and ``star`` layers.

    If the folder contains raw tables, update feeds and archived extracts as ``<name>.parquet``,
    the downstream layers are computed on demand. If it is the root of a loaded warehouse, the
    stored layers are read instead. That mode supports every query except loads, merges and
    streams, which have their own warehouse entry points.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        warehouse = Warehouse(spark, folder)
        if warehouse.files.exists(f"{warehouse.root}/silver"):
            self.as_of = now()
            self.bronze = warehouse.bronze
            self.silver = warehouse.silver
            self.star = PublishedStarSchema(warehouse)
        else:
            self.as_of = SNAPSHOT_TIME
            self.bronze = Layer(lambda table: self._read(table, schemas.BRONZE[table]))
            self.silver = clean_layer(self.bronze, self.as_of)
            self.star = DerivedStarSchema(self.silver)

    def as_stored(self, table: str) -> DataFrame:
        """Read a raw table with the schema inferred from its files, lowercasing column names."""
        df = self.spark.read.parquet(self._path(table))
        return df.toDF(*map(str.lower, df.columns))

    def feed(self, name: str) -> DataFrame:
        return self._read(name, schemas.FEEDS[name])

    @cached_property
    def extract_lines(self) -> DataFrame:
        return self._read("extract_lines", schemas.EXTRACT_LINES_SCHEMA)

    def restore_extracts(self, *tables: str) -> str:
        """Write the archived extracts for ``tables`` (default: all) to a new source folder."""
        lines_df = self.extract_lines
        source = scratch_path(self.spark, "source")
        write_extracts(
            (
                lines_df.filter(lines_df.source_table.isin(*tables))
                if tables
                else lines_df
            ),
            source,
        )
        return source

    def as_warehouse(self) -> Warehouse:
        """Create a scratch warehouse whose bronze layer reads the raw tables in place."""
        warehouse = Warehouse.scratch(self.spark)

        def attach_table(table: str) -> None:
            warehouse.table("bronze", table).attach(
                self._path(table), schemas.BRONZE[table]
            )

        run_in_parallel(
            self.spark, *(partial(attach_table, table) for table in schemas.TABLES)
        )
        return warehouse

    def copy_to_warehouse(self) -> Warehouse:
        """Create a scratch warehouse and copy the raw tables into its bronze layer."""
        warehouse = Warehouse.scratch(self.spark)
        write_table = partial(warehouse.replace, "bronze")
        run_in_parallel(
            self.spark,
            *(partial(write_table, t, self.bronze[t]) for t in schemas.TABLES),
        )
        return warehouse

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
