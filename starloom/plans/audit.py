"""Load audit logging: row counts, timing and status for every table in every run."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string

from starloom.functions.dates import seconds_between
from starloom.schemas import BIGINT, INT, TEXT, TIMESTAMP, build_schema
from starloom.session import side_by_side
from starloom.sources.tables import create_empty_df
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"
MISSING, REFUSED = "missing", "refused"
ALL_TABLES_MARKER = "all"

AUDIT_SCHEMA = build_schema(
    run_id=TEXT,
    layer=TEXT,
    step=INT,
    table_name=TEXT,
    status=TEXT,
    rows_written=BIGINT,
    error=TEXT,
    failed_file=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
)

# Commits a table's staged rows and returns the row count.
CommitFn = Callable[[], int]
# Stages a table's new rows without committing them. Returns None if the table is up to date.
WriteFn = Callable[[], CommitFn | None]


class LoadError(RuntimeError):
    """Raised when a table fails to load. That table and all later ones are left unchanged."""

    def __init__(self, layer: str, table: str, reason: str):
        super().__init__(f"Loading {layer}.{table} failed: {reason}")
        self.layer = layer
        self.table = table


class BadFileError(ValueError):
    """Raised when a load step fails because of a specific input file."""

    def __init__(self, file_name: str, reason: str):
        super().__init__(f"{file_name} {reason}")
        self.file_name = file_name


class MissingFileError(BadFileError):
    """Raised when a table's source path matches no files."""


def now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class _AuditEntry:
    """A mutable audit record, updated as the load progresses."""

    layer: str
    step: int | None
    table_name: str
    status: str = SKIPPED
    rows_written: int = 0
    error: str | None = None
    failed_file: str | None = None
    started_at: datetime = field(default_factory=now)
    ended_at: datetime | None = None

    def timed(self, write_fn: WriteFn) -> CommitFn | None:
        self.started_at = now()
        try:
            return write_fn()
        finally:
            self.ended_at = now()

    def fail(self, error: Exception) -> None:
        self.status = MISSING if isinstance(error, MissingFileError) else FAILED
        self.error = str(error).strip().partition("\n")[0] or type(error).__name__
        self.failed_file = error.file_name if isinstance(error, BadFileError) else None


class LoadRun:
    """A single warehouse load run that appends its progress to the audit table."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.id = f"{now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def load_layer(
        self, layer: str, writers: Mapping[str, WriteFn], stage_all_first: bool = False
    ) -> None:
        """Overwrite tables in the given order; record the first error and raise ``LoadError``.

        Tables are staged in parallel so that small ones do not leave the cluster idle, but are
        committed in order. With ``stage_all_first``, nothing is committed until every table is
        staged. Each status is persisted immediately, so the audit survives a killed run.
        """
        layer_entry = _AuditEntry(layer, None, ALL_TABLES_MARKER, LOADED)
        entries = [
            _AuditEntry(layer, step, table)
            for step, table in enumerate(writers, start=1)
        ]
        tasks = [partial(entry.timed, writers[entry.table_name]) for entry in entries]
        with side_by_side(self.warehouse.spark, *tasks) as futures:
            try:
                if stage_all_first:
                    for entry, future in zip(entries, futures):
                        future.result()
                for entry, future in zip(entries, futures):
                    commit = future.result()
                    entry.rows_written = commit() if commit else 0
                    entry.status = LOADED if commit else KEPT
                    layer_entry.rows_written += entry.rows_written
                    self._record(entry)
            except Exception as error:
                entry.fail(error)
                layer_entry.fail(error)
                unfinished = [e for e in entries if e.status not in (LOADED, KEPT)]
                self._record(*unfinished, layer_entry)
                raise LoadError(layer, entry.table_name, entry.error) from error
        self._record(layer_entry)

    def refuse(
        self, layer: str, tables: Sequence[str], error: BadFileError
    ) -> NoReturn:
        """Record all ``tables`` as refused because of a bad file and raise ``LoadError``."""
        steps = [*enumerate(tables, start=1), (None, ALL_TABLES_MARKER)]
        error_fields = {"error": str(error), "failed_file": error.file_name}
        self._record(
            *(
                _AuditEntry(layer, step, table, REFUSED, **error_fields)
                for step, table in steps
            )
        )
        raise LoadError(layer, ALL_TABLES_MARKER, str(error)) from error

    def audit(self) -> DataFrame:
        """Return the audit records for this run."""
        return read_audit(self.warehouse).filter(col("run_id") == self.id)

    def _record(self, *entries: _AuditEntry) -> None:
        lines = []
        for entry in entries:
            row = asdict(entry) | {
                "run_id": self.id,
                "ended_at": entry.ended_at or now(),
            }
            lines.append(json.dumps(row, default=datetime.isoformat))
            log.info("%(layer)s.%(table_name)s: %(status)s, %(rows_written)d rows", row)
        path = f"{_audit_folder(self.warehouse)}/{self.id}-{uuid.uuid4().hex[:8]}.json"
        self.warehouse.files.write_text(path, "\n".join(lines))


def read_audit(warehouse: Warehouse) -> DataFrame:
    """Read the audit records of all runs, stored as JSON Lines so appends need no Spark job."""
    spark = warehouse.spark
    folder = _audit_folder(warehouse)
    if warehouse.files.exists(folder):
        audit_df = spark.read.schema(AUDIT_SCHEMA).json(folder)
    else:
        audit_df = create_empty_df(spark, AUDIT_SCHEMA)
    duration = seconds_between("started_at", "ended_at")
    message = format_string("Load Duration: %d seconds", duration)
    return audit_df.withColumns({"duration_seconds": duration, "message": message})


def _audit_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/ops/load_audit"
