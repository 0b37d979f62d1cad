"""Warehouse layers and tables, stored under one root folder and registered in the Spark catalog."""

import functools
import posixpath
import re
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, VarcharType

from starloom import schemas
from starloom.session import run_in_parallel
from starloom.sources.filesystem import FileSystem
from starloom.sources.scratch import scratch_path
from starloom.sources.tables import (
    TARGET_FILE_BYTES,
    StagedWrite,
    Table,
    TableVersion,
    conform_to_schema,
)

LAYERS = {"bronze": schemas.BRONZE, "silver": schemas.SILVER, "gold": schemas.GOLD}
LOADED_LAYERS = ("bronze", "silver")
FACT = "fact_sales"
DIMENSIONS = ("dim_customers", "dim_product")

# The catalog entries of the three gold tables are updated together, by one thread at a time.
_star_lock = threading.Lock()


class Layer:
    """The six source tables of one warehouse layer, each loaded lazily on first access."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._fetch = functools.cache(loader)

    def __getitem__(self, table: str) -> DataFrame:
        return self._fetch(table)

    @property
    def customers(self) -> DataFrame:
        return self[schemas.CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[schemas.PRODUCTS]

    @property
    def sales(self) -> DataFrame:
        return self[schemas.SALES]

    @property
    def demographics(self) -> DataFrame:
        return self[schemas.DEMOGRAPHICS]

    @property
    def locations(self) -> DataFrame:
        return self[schemas.LOCATIONS]

    @property
    def categories(self) -> DataFrame:
        return self[schemas.CATEGORIES]


class Warehouse:
    """A warehouse stored under ``root``. Each layer is the catalog database ``<prefix><layer>``.

    The files are the source of truth; the catalog only references them and is updated on every
    commit. In a session that starts with an empty catalog, ``register_all`` restores the entries.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A prefix may hold only letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.prefix = prefix
        self.files = FileSystem(spark.sparkContext, root)
        self.root = self.files.qualified(root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create a uniquely prefixed temporary warehouse that lasts as long as the application."""
        return cls(
            spark, scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:12]}_"
        )

    def name(self, layer: str, table: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self.prefix}{layer}.{table}"

    def table(
        self,
        layer: str,
        table: str,
        partition_by: Column | None = None,
        gather: bool = True,
    ) -> Table:
        on_commit = functools.partial(self.register, layer, table)
        return Table(
            self.spark, f"{self.root}/{layer}/{table}", partition_by, gather, on_commit
        )

    def star_versions(self) -> dict[str, TableVersion]:
        """Return mutually consistent versions of the three gold tables.

        The fact table records the dimension versions it was built with. Its commit therefore
        publishes the star schema atomically; dimensions committed earlier stay hidden until then.
        """
        fact_version = self.table("gold", FACT).version()
        return {FACT: fact_version} | {
            name: self.table("gold", name).version(fact_version.progress.get(name))
            for name in DIMENSIONS
        }

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(self.name(layer, table))

    @property
    def bronze(self) -> Layer:
        return Layer(lambda table: self.table("bronze", table).read())

    @property
    def silver(self) -> Layer:
        """The cleaned tables, without the load timestamp and merge state columns."""
        hidden_columns = (schemas.LOAD_TIMESTAMP_COLUMN, *schemas.MERGE_STATE_COLUMNS)
        return Layer(
            lambda table: self.table("silver", table).read().drop(*hidden_columns)
        )

    def create(
        self,
        reset: bool = False,
        layers: Mapping[str, Mapping[str, StructType]] = LAYERS,
    ) -> None:
        """Create the three layers and the twelve bronze and silver tables.

        Existing tables keep their rows unless ``reset`` is set, which drops and recreates them
        empty, along with any published star schema. The bronze and silver tables declare the
        text limit and reject any later write that exceeds it.
        """
        tasks = []
        for layer, tables in layers.items():
            self._create_database(layer)
            for table, schema in tables.items():
                if layer in LOADED_LAYERS or self.table(layer, table).exists():
                    tasks.append(
                        functools.partial(
                            self.create_table, layer, table, reset, schema
                        )
                    )
        run_in_parallel(self.spark, *tasks)

    def create_table(
        self,
        layer: str,
        table: str,
        reset: bool = False,
        schema: StructType | None = None,
    ) -> None:
        """Create one table, using its declared schema by default; see ``create``."""
        target = self.table(layer, table)
        if reset:
            self.unregister(layer, table)
        if reset or not target.exists():
            limit = schemas.MAX_TEXT_LENGTH if layer in LOADED_LAYERS else None
            target.commit(StagedWrite(schema or LAYERS[layer][table]), text_limit=limit)
        else:
            self.register(layer, table, target.version())

    def prepare(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        progress: Mapping[str, int] | None = None,
    ) -> Callable[[], int]:
        """Stage a full refresh, conforming ``df`` to the table's declared schema if it has one.

        Returns a callable that commits the staged data; see ``switch``.
        """
        schema = LAYERS.get(layer, {}).get(table)
        staged = self.table(layer, table).stage(
            conform_to_schema(df, schema) if schema else df
        )
        return functools.partial(self.switch, layer, table, staged, progress)

    def switch(
        self,
        layer: str,
        table: str,
        staged: StagedWrite,
        progress: Mapping[str, int] | None = None,
    ) -> int:
        """Commit staged data as a full overwrite of a table and return the row count."""
        self.table(layer, table).commit(staged, progress=progress)
        return staged.row_count

    def replace(self, layer: str, table: str, df: DataFrame) -> int:
        """Fully refresh a table and return its row count. A failure leaves the old rows intact."""
        commit = self.prepare(layer, table, df)
        return commit()

    def store(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Fully refresh a table and read it back from the catalog."""
        self.replace(layer, table, df)
        return self.read(layer, table)

    def publish_view(self, layer: str, view: str, query: str) -> None:
        """Create or replace a view. It is evaluated on each read, so it reflects every reload."""
        self._create_database(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {query}")

    def register(self, layer: str, table: str, version: TableVersion) -> None:
        """Point a table's catalog entry at its latest version; see also ``star_versions``."""
        if layer == "gold" and table in schemas.GOLD:
            self._register_star(schemas.GOLD if table == FACT else [table])
        else:
            self._point(layer, table, version)

    def declare(
        self, layer: str, table: str, columns: str, clauses: str, location: str
    ) -> None:
        """Create an external Parquet table. Dropping it leaves the files in place."""
        self._create_database(layer)
        self.spark.sql(
            f"CREATE TABLE {self.name(layer, table)} ({columns}) USING parquet {clauses}"
            f" LOCATION {_quote_sql_string(location)}"
        )

    def unregister(self, layer: str, table: str) -> None:
        """Drop a table from the catalog without deleting its files."""
        with _star_lock:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")

    def register_all(self) -> None:
        """Register every stored table in the catalog."""
        for layer, table, version in self._stored_tables():
            self.register(layer, table, version)

    def compact(
        self,
        tables: Sequence[Table] | None = None,
        target_bytes: int = TARGET_FILE_BYTES,
    ) -> list[str]:
        """Compact the small files left by appends and merges. Stop those writers first.

        Defaults to all tables except the star schema tables, which are always fully rewritten.
        Afterwards, calls ``remove_unused`` to clean up the replaced files and returns its result.
        """
        if tables is None:
            stored_tables = [
                (layer, table) for layer, table, _ in self._stored_tables()
            ]
            star_tables = {("gold", table) for table in schemas.GOLD}
            tables = [
                self.table(*table_id)
                for table_id in stored_tables
                if table_id not in star_tables
            ]
        for table in tables:
            table.compact(target_bytes)
        return self.remove_unused(tables)

    def remove_unused(self, tables: Sequence[Table]) -> list[str]:
        """Delete the unused folders that this application wrote for ``tables``.

        Returns their remaining unused folders, which are left for an administrator to clean up.
        No job may be writing to these tables or reading earlier versions of them.
        """
        unused = set(self.unused_folders())
        paths = [table.path for table in tables]
        for path in paths:
            self.files.remove_own_folders(path, unused)
        prefixes = tuple(f"{path}/" for path in paths)
        return sorted(
            p for p in unused if p.startswith(prefixes) and self.files.exists(p)
        )

    def unused_folders(self) -> list[str]:
        """List data folders that no current version references: superseded data and failed loads.

        They are safe to delete while no job is reading or writing.
        """
        data_folders = self.files.matches(f"{self.root}/*/*/data-*")
        referenced = {
            path
            for version in self.star_versions().values()
            for path in version.paths()
        }
        for layer, table, version in self._stored_tables():
            referenced |= {
                *version.paths(),
                self.table(layer, table).index_folder(version.progress),
            }
        referenced_parents = {posixpath.dirname(path) for path in referenced}
        candidates = [
            path
            for folder in data_folders
            for path in (
                self.files.matches(f"{folder}/*=*")
                if folder in referenced_parents
                else [folder]
            )
        ]
        return [path for path in candidates if path not in referenced]

    def _register_star(self, tables: Collection[str]) -> None:
        with _star_lock:
            for table, version in self.star_versions().items():
                if version.number and table in tables:
                    self._point("gold", table, version)

    def _point(self, layer: str, table: str, version: TableVersion) -> None:
        name = self.name(layer, table)
        paths = version.paths()
        if not paths:
            paths = [f"{self.root}/{layer}/{table}/empty"]
            self.files.make_folder(paths[0])
        if self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(_build_location_glob(paths))}"
            )
        else:
            # Without this option, Spark would infer partition columns from the folder names.
            options = "OPTIONS (recursiveFileLookup true)"
            self.declare(
                layer,
                table,
                _get_catalog_columns(layer, version),
                options,
                _build_location_glob(paths),
            )

    def _stored_tables(self) -> Iterator[tuple[str, str, TableVersion]]:
        for path in self.files.matches(f"{self.root}/*/*/_versions"):
            *_, layer, table, _ = path.split("/")
            yield layer, table, self.table(layer, table).version()

    def _create_database(self, layer: str) -> None:
        location = _quote_sql_string(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
        )


def _get_catalog_columns(layer: str, version: TableVersion) -> str:
    """Return the column DDL for a table's catalog entry."""
    hidden_columns = schemas.MERGE_STATE_COLUMNS if layer == "silver" else ()
    text_type = VarcharType(version.text_limit) if version.text_limit else schemas.TEXT
    visible_fields = [
        StructField(field.name, text_type) if field.dataType == schemas.TEXT else field
        for field in version.schema.toNullable()
        if field.name not in hidden_columns
    ]
    return StructType(visible_fields).toDDL()


def _build_location_glob(paths: Sequence[str]) -> str:
    """Combine ``paths`` into one glob pattern, since a catalog table has a single location."""
    if len(paths) == 1:
        return paths[0]
    parent = posixpath.commonprefix(paths).rpartition("/")[0]
    return parent + "/{" + ",".join(path[len(parent) + 1 :] for path in paths) + "}"


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
