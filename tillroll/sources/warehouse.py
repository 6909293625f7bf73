"""The warehouse: star-schema tables as Parquet folders under one root.

Layout under ``root``:

- ``staging_receipts/write=NAME/attempt=ID/sale_date=YYYY-MM-DD/``: staged
  lines. Every write has a name of its own (a stream and its epoch, or the
  offsets of a batch) and a folder that nothing else writes to.
- ``rejected_receipts/write=NAME/attempt=ID/``: quarantined messages.
- ``retried_messages/`` and ``quarantine_retries/``: quarantined messages as judged
  again, and the writes whose place their rejects take.
- ``purged_staging/``: the staged folders whose lines a load has taken over.
- ``fact_sales/date_id=YYYY-MM-DD/``: append-only facts, pruned by date.
- ``rewritten_facts/attempt=ID/date_id=YYYY-MM-DD/``: days of facts that were
  rewritten, and ``replaced_facts/``: the files whose rows they replace.
- ``dim_sku``, ``dim_store``, ``dim_date``: append-only dimensions.
- ``sku_costs``, ``sku_compensations``, ``promotions``: lookups.
- ``sales_dashboard_today/version=N/``: each refresh writes a new version;
  readers take the highest complete one. Nothing is updated in place.

A named write counts once Spark has marked its attempt as complete. Repeating
it then adds nothing; an attempt that broke off is never read, and the repeat
writes a new one. A purge names exactly the folders that a load has read, so
lines staged meanwhile stay, whatever their batch id. Purged folders are no
longer read, but their files stay until the storage's own retention removes them.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from tillroll.schemas import (
    DASHBOARD_COLUMNS,
    REJECTS,
    STAGING_COLUMNS,
    TABLES,
)
from tillroll.session import scratch_folder
from tillroll.sources.tables import TableSource

STAGING = "staging_receipts"
FACTS = "fact_sales"
DASHBOARD = "sales_dashboard_today"
REJECTED = "rejected_receipts"
PURGED = "purged_staging"
REWRITTEN = "rewritten_facts"
REPLACED = "replaced_facts"
RETRIES = "quarantine_retries"

REJECT_COLUMNS = REJECTS.fieldNames()


def _with_field(schema: StructType, name: str, dtype) -> StructType:
    return StructType(list(schema.fields) + [StructField(name, dtype, True)])


STORED_SCHEMAS: dict[str, StructType] = dict(TABLES)
STORED_SCHEMAS[STAGING] = _with_field(TABLES[STAGING], "sale_date", DateType())
STORED_SCHEMAS[DASHBOARD] = _with_field(TABLES[DASHBOARD], "version", IntegerType())
STORED_SCHEMAS[REJECTED] = _with_field(REJECTS, "batch_id", TABLES[STAGING]["batch_id"].dataType)
STORED_SCHEMAS[PURGED] = StructType(
    [StructField("write", StringType(), True), StructField("sale_date", DateType(), True)]
)
STORED_SCHEMAS[REWRITTEN] = _with_field(TABLES[FACTS], "attempt", StringType())
STORED_SCHEMAS[RETRIES] = StructType([StructField("retry", StringType(), True), StructField("write", StringType(), True)])
STORED_SCHEMAS[REPLACED] = StructType([StructField("attempt", StringType(), True), StructField("file", StringType(), True)])

PARTITIONS: dict[str, tuple[str, ...]] = {
    STAGING: ("sale_date",),
    FACTS: ("date_id",),
    DASHBOARD: ("version",),
}

WAREHOUSE_TABLES = (
    STAGING,
    "sku_costs",
    "sku_compensations",
    "promotions",
    "dim_sku",
    "dim_store",
    "dim_date",
    FACTS,
    DASHBOARD,
)


class StagedFolder(NamedTuple):
    """The lines of one sale date that one named write has staged."""

    write: str
    sale_date: str
    path: str


class Warehouse:
    """Reads and writes the warehouse tables under ``root`` (any Hadoop path).

    With ``exports``, its tables other than staging are read in place, before
    the rows that the warehouse itself has added to them.
    """

    def __init__(self, spark: SparkSession, root: str, exports: TableSource | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.exports = exports
        #: Staged folders whose SKUs, stores and dates are all in the dimensions.
        self.with_members: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- reads ---------------------------------------------------------------

    def stored(self, name: str) -> DataFrame:
        """The table as stored, partition columns included. Empty if never written."""
        if name == STAGING:
            return self.read_staged(self.staged_folders())
        if name == REJECTED:
            return self.read_quarantined(self.open_quarantine())
        if name == FACTS:
            return self._facts()
        own = self._read(name, [self.path(name)])
        if self.exports is None or name not in TABLES:
            return own
        return self._exported(name).select(*own.columns).union(own)

    def _facts(self) -> DataFrame:
        """All facts but those in replaced files, which rewritten days hold anew."""
        own = self._read(FACTS, [self.path(FACTS)])
        if self.exports is not None:
            return self._exported(FACTS).select(*own.columns).union(own)
        replaced = self._replaced()
        return self._facts_by_file(replaced).drop("_file", "_bytes") if replaced else own

    def _replaced(self) -> list[Row]:
        return self._read(REPLACED, [self.path(REPLACED)]).collect()

    def _facts_by_file(self, replaced: list[Row]) -> DataFrame:
        """The current facts, each with the file that holds it and that file's size."""
        folders = [f"{self.path(REWRITTEN)}/attempt={attempt}" for attempt in sorted({r.attempt for r in replaced})]
        tables = [self._read(FACTS, [self.path(FACTS)])] + [self._read(REWRITTEN, [folder]) for folder in folders]
        columns = STORED_SCHEMAS[FACTS].fieldNames()
        rows = reduce(DataFrame.union, [t.select(*columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes")) for t in tables])
        return rows.where(~F.col("_file").isin([r.file for r in replaced])) if replaced else rows

    def _exported(self, name: str) -> DataFrame:
        rows = self.exports.table(name)
        return rows.withColumn("version", F.lit(-1)) if name == DASHBOARD else rows

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = STORED_SCHEMAS[name]
        if not paths:
            return self.spark.createDataFrame([], schema)
        try:
            return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def _glob(self, pattern: str) -> list[str]:
        """Paths under the root that match, from the file system that holds it."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        system = found.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [status.getPath().toString() for status in system.globStatus(found) or []]

    def _complete(self, name: str, write: str = "*") -> dict[str, str]:
        """The folder of each named write: its first complete attempt by attempt id."""
        attempts: dict[str, str] = {}
        for marker in sorted(self._glob(f"{name}/write={write}/attempt=*/_SUCCESS")):
            folder = marker.rsplit("/", 1)[0]
            attempts.setdefault(re.search("/write=([^/]+)/attempt=[^/]+$", folder)[1], folder)
        return attempts

    def staged_folders(self, day: dt.date | None = None) -> list[StagedFolder]:
        """Folders of staged lines that no load has taken over yet, of ``day`` or of all days."""
        purged = self._read(PURGED, [self.path(PURGED)])
        if day is not None:
            purged = purged.where(F.col("sale_date") == F.lit(day))
        gone = {(r.write, str(r.sale_date)) for r in purged.distinct().collect()}
        complete = self._complete(STAGING)
        folders = []
        for path in self._glob(f"{STAGING}/write=*/attempt=*/sale_date={day or '*'}"):
            attempt, date = path.rsplit("/sale_date=", 1)
            write = re.search("/write=([^/]+)/", path)[1]
            if complete.get(write) == attempt and (write, date) not in gone:
                folders.append(StagedFolder(write, date, path))
        return folders

    def read_staged(self, folders: list[StagedFolder]) -> DataFrame:
        """The lines in exactly these folders, with their sale_date."""
        return self._read(STAGING, [f.path for f in folders])

    def _retries(self) -> dict[str, set[str]]:
        """The quarantine writes that each retry covers."""
        covered: dict[str, set[str]] = {}
        for row in self._read(RETRIES, [self.path(RETRIES)]).collect():
            covered.setdefault(row.retry, set()).add(row.write)
        return covered

    def open_quarantine(self) -> list[str]:
        """Names of the quarantine writes that no finished retry has replaced."""
        complete = self._complete(REJECTED)
        replaced = {write for retry, writes in self._retries().items() if retry in complete for write in writes}
        return sorted(complete.keys() - replaced)

    def read_quarantined(self, writes: list[str]) -> DataFrame:
        """The rejected messages of exactly these writes."""
        complete = self._complete(REJECTED)
        return self._read(REJECTED, [complete[write] for write in writes])

    def begin_retry(self, retry: str, writes: list[str]) -> None:
        """Announce that the rejects of the write named ``retry``, once complete, replace those of ``writes``."""
        rows = self.spark.createDataFrame([(retry, write) for write in writes], STORED_SCHEMAS[RETRIES])
        self.append(RETRIES, rows.coalesce(1))

    def unfinished_retry(self) -> str | None:
        """The name of a retry that was announced but whose rejects are not complete."""
        complete = self._complete(REJECTED)
        return next((retry for retry in self._retries() if retry not in complete), None)

    def table(self, name: str) -> DataFrame:
        """The table in its logical columns."""
        if name == STAGING:
            return self.stored(STAGING).select(*STAGING_COLUMNS)
        if name == DASHBOARD:
            return self.dashboard()
        if name == REJECTED:
            return self.stored(REJECTED).select(*REJECT_COLUMNS)
        return self.stored(name).select(*TABLES[name].fieldNames())

    def staging_for_day(self, day: dt.date) -> DataFrame:
        """The staged lines of one sale date, read from that date's folders only."""
        return self.read_staged(self.staged_folders(day)).select(*STAGING_COLUMNS)

    def _dashboard_versions(self, having: str = "") -> list[int]:
        """Numbers of the dashboard versions, complete or not, whose folders hold ``having``."""
        found = self._glob(f"{DASHBOARD}/version=*{having}")
        return [int(re.search("/version=([0-9]+)", path)[1]) for path in found]

    def dashboard_version(self) -> int | None:
        """The newest complete dashboard version; -1 is the exported one, None is none at all."""
        return max(self._dashboard_versions("/_SUCCESS"), default=None if self.exports is None else -1)

    def dashboard(self) -> DataFrame:
        version = self.dashboard_version()
        if version == -1:
            return self.exports.table(DASHBOARD).select(*DASHBOARD_COLUMNS)
        folders = [] if version is None else [f"{self.path(DASHBOARD)}/version={version}"]
        return self._read(DASHBOARD, folders).select(*DASHBOARD_COLUMNS)

    # -- writes --------------------------------------------------------------

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, cast to the table's declared columns (positional by name)."""
        schema = STORED_SCHEMAS[name]
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if name == FACTS:
            out = out.hint("rebalance", "date_id")  # few files of even size, however many tasks and days
        writer = out.write.mode("append")
        if name in PARTITIONS:
            writer = writer.partitionBy(*PARTITIONS[name])
        writer.parquet(self.path(name))

    def fact_files(self) -> DataFrame:
        """(date_id, file, bytes, facts, revenue) of each data file that holds current facts."""
        rows = self._facts_by_file(self._replaced())
        return rows.groupBy("date_id", F.col("_file").alias("file")).agg(
            F.max("_bytes").alias("bytes"), F.count("*").alias("facts"), F.sum("revenue").alias("revenue")
        )

    def rewrite_facts(
        self,
        days: list[dt.date],
        change: Callable[[DataFrame], DataFrame],
        spread: Callable[[DataFrame], DataFrame] = lambda rows: rows.hint("rebalance", "date_id"),
    ) -> None:
        """Replace the facts of these days by ``change`` of them; facts appended meanwhile stay.

        ``spread`` deals the new rows to tasks, each of which writes one file a day.
        The new rows count from the moment that the list of the files they replace
        is written, as one file. A run that breaks off before leaves the old rows.
        """
        if self.exports is not None:
            raise ValueError("exported facts are read in place and can't be rewritten")
        old = self._facts_by_file(self._replaced()).where(F.col("date_id").isin(days))
        files = [r[0] for r in old.select("_file").distinct().collect()]
        rows = old.where(F.col("_file").isin(files)).drop("_file", "_bytes")
        attempt = uuid.uuid4().hex
        spread(change(rows)).write.partitionBy("date_id").parquet(f"{self.path(REWRITTEN)}/attempt={attempt}")
        replaced = self.spark.createDataFrame([(attempt, file) for file in files], STORED_SCHEMAS[REPLACED])
        self.append(REPLACED, replaced.coalesce(1))

    def _write_once(self, name: str, rows: DataFrame, write: str) -> bool:
        """Store ``rows`` as the write of that name, unless it is complete already."""
        if self._complete(name, write):
            return False
        writer = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_SCHEMAS[name].fields]).write
        if name in PARTITIONS:
            writer = writer.partitionBy(*PARTITIONS[name])
        writer.parquet(f"{self.path(name)}/write={write}/attempt={uuid.uuid4().hex}")
        return True

    def append_staging(self, lines: DataFrame, write: str, batch_id: int | None = None) -> bool:
        """Stage the lines of one named write, once. Returns False when they were staged already.

        ``batch_id`` gives the lines their place in the order of arrival; without
        it they keep their own. ``write`` may hold letters, digits and hyphens.
        """
        if batch_id is not None:
            lines = lines.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        return self._write_once(STAGING, lines.withColumn("sale_date", F.to_date("datetime")), write)

    def append_rejects(self, rejected: DataFrame, write: str, batch_id: int) -> bool:
        """Quarantine the rejected messages of one named write, once."""
        return self._write_once(REJECTED, rejected.withColumn("batch_id", F.lit(batch_id).cast("bigint")), write)

    def write_dashboard(self, rows: DataFrame) -> int:
        """Write ``rows`` as a new dashboard version and return its number."""
        version = max(self._dashboard_versions(), default=-1) + 1
        types = TABLES[DASHBOARD].fields
        out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in types])
        out.write.parquet(f"{self.path(DASHBOARD)}/version={version}")
        return version

    def purge_staged(self, folders: list[StagedFolder]) -> None:
        """Take the lines of these folders out of staging, in one commit."""
        if folders:
            rows = [(f.write, f.sale_date) for f in folders]
            gone = self.spark.createDataFrame(rows, "write string, sale_date string")
            self.append(PURGED, gone.coalesce(1))

    # -- setup ---------------------------------------------------------------

    def create(self) -> "Warehouse":
        """Create every table that does not exist yet, empty and typed; keep existing data.

        Staging and quarantine need no creation: their folders come with the writes.
        """
        for name in WAREHOUSE_TABLES:
            if name == STAGING or self._exists(name):
                continue
            empty = self.spark.createDataFrame([], STORED_SCHEMAS[name])
            self.append(name, empty)
        return self

    def _exists(self, name: str) -> bool:
        try:
            self.spark.read.schema(STORED_SCHEMAS[name]).parquet(self.path(name))
            return True
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return False
            raise

    def seed_from(self, source: TableSource, tables: tuple[str, ...] = WAREHOUSE_TABLES) -> "Warehouse":
        """Create the tables from exported Parquet files (one file per table).

        Staged lines come in as one write; the current dashboard becomes version 0.
        """
        for name in tables:
            df = source.table(name)
            if name == STAGING:
                self.append_staging(df, "exported")
                continue
            if name == DASHBOARD:
                self.write_dashboard(df)
                continue
            self.append(name, df)
        return self


def seeded_warehouse(spark: SparkSession, source_dir: str, purpose: str = "warehouse") -> Warehouse:
    """A new warehouse in a fresh scratch folder, filled from the exported tables."""
    return Warehouse(spark, scratch_folder(spark, purpose)).seed_from(TableSource(spark, source_dir))


def overlaid_warehouse(spark: SparkSession, source_dir: str, purpose: str = "warehouse") -> Warehouse:
    """A new warehouse over the exported tables: staging is copied, the others are read in place."""
    source = TableSource(spark, source_dir)
    return Warehouse(spark, scratch_folder(spark, purpose), source).seed_from(source, (STAGING,))
