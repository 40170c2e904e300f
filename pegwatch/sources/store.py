"""A folder of stored market tables with versioned and appended tables.

Plain Parquet has no transactions, so the store follows two rules:

* Tables whose whole state is replaced (``coins``, ``coin_classifications`` and
  derived summaries) are written as a new numbered version. A version becomes
  visible only when its rows are appended to the catalog, after the data is
  written, so a reader never sees a half-written version and a writer never
  overwrites the version it reads. A version may share folders of unchanged
  rows with others.
* Tables that only grow (``price_snapshots``, ``pipeline_runs`` and the
  quarantine tables) are appended to one open folder; the price history is
  partitioned by ``snapshot_date`` so that reads of recent hours prune folders.
  They also have parts: whole folders that count from the moment the catalog
  lists them. Rows that must arrive once, however often their step is repeated,
  are added as parts with a key, and upkeep moves appended rows into parts.

A table may also start from an existing read-only table ("base"), such as an
imported history; reads then return the base plus everything appended since.
One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pegwatch import schemas
from pegwatch.session import require_utc, utc_time
from pegwatch.sources.tables import with_snapshot_date

CATALOG = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Appended tables and their partition column.
APPENDED = {
    "price_snapshots": "snapshot_date",
    "pipeline_runs": None,
    "rejected_records": None,
    "quarantined_pages": None,
}

QUARANTINED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("landing_path", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
REJECTED_RECORDS = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

PAGE_RUNS = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("landed_at", T.TimestampType()), *schemas.RUNS.fields[1:]]
)
QUALITY_ALERTS = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("snapshot_timestamp", T.TimestampType()),
        T.StructField("flag", T.StringType()),
        T.StructField("change", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("volume_24h", T.DoubleType()),
    ]
)

STORE_SCHEMAS = {
    **schemas.TABLES,
    "page_runs": PAGE_RUNS,
    "quality_alerts": QUALITY_ALERTS,
    "quarantined_pages": QUARANTINED_PAGES,
    "rejected_records": REJECTED_RECORDS,
}


# Tables whose parts only serve the step that wrote them.
JOURNALS = {"stream_inserts"}


def step_of(path: str) -> str:
    """The key of the step that wrote a version, or an empty text."""
    return path.rsplit("/", 1)[-1].partition("-")[2].rpartition("-")[0]


def part_date(path: str) -> str | None:
    """The snapshot date that a part of the price history covers, as text."""
    found = re.search(r"/snapshot_date=([^/]+)$", path)
    return found and found[1]


class MarketStore:
    """Stored market tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, extra_schemas: dict[str, T.StructType] | None = None):
        require_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = {**STORE_SCHEMAS, **(extra_schemas or {})}
        self._catalog_rows: list | None = None
        self.made: set[str] = set()  # folders that this object began to write

    # catalog -----------------------------------------------------------------
    @property
    def catalog_path(self) -> str:
        return f"{self.root}/_catalog"

    def _catalog(self) -> list:
        if self._catalog_rows is None:
            reader = self.spark.read.schema(CATALOG).option("recursiveFileLookup", "true")
            try:
                # Upkeep repeats rows while it merges commits, so equal ones count once.
                rows = dict.fromkeys(reader.parquet(self.catalog_path).collect())
                self._catalog_rows = [Row(**r.asDict() | {"committed_at": utc_time(r.committed_at)}) for r in rows]
            except Exception as exc:  # no catalog yet: an empty store
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                self._catalog_rows = []
        return self._catalog_rows

    def _commit(self, table: str, kind: str, version: int, path: str) -> None:
        self.commit_all([(table, kind, version, path)])

    def commit_all(self, entries: list[tuple[str, str, int, str]]) -> None:
        """List ``table, kind, version, path`` entries in the catalog: all of them or, if interrupted, none."""
        now = dt.datetime.now(dt.timezone.utc)
        self._write_commit([Row(**dict(zip(CATALOG.fieldNames(), (*entry, now)))) for entry in entries])

    def _write_commit(self, rows: list) -> None:
        table = pa.Table.from_pylist([r.asDict() for r in rows], to_arrow_schema(CATALOG))
        frame = self.spark.createDataFrame(table, CATALOG)
        frame.coalesce(1).write.parquet(self.new_folder(f"{self.catalog_path}/commit"))
        if self._catalog_rows is not None:
            self._catalog_rows = self._catalog_rows + rows

    def file_system(self, path: str):
        """The file system of ``path`` and the path as it takes it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def new_folder(self, prefix: str) -> str:
        """A path that no earlier attempt used, noted as made by this object."""
        path = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self.made.add(path)
        return path

    def _entries(self, table: str, kind: str) -> list:
        return [r for r in self._catalog() if r.table_name == table and r.kind == kind]

    # layout ------------------------------------------------------------------
    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def latest_version(self, table: str) -> int:
        versions = [r.version for r in self._entries(table, "version")]
        return max(versions) if versions else 0

    def version_folders(self, table: str, but_step: str | None = None) -> list[str]:
        """The folders of the newest version of ``table``, of those that the step ``but_step`` did not write."""
        versions = [r for r in self._entries(table, "version") if but_step is None or step_of(r.path) != but_step]
        newest = max((r.version for r in versions), default=None)
        return [r.path for r in versions if r.version == newest]

    def attach(self, table: str, path: str) -> None:
        """Start ``table`` from an existing read-only table at ``path``."""
        self._commit(table, "base", 0, path)

    def attach_all(self, paths: dict[str, str]) -> "MarketStore":
        """Attach several base tables with one catalog write."""
        self.commit_all([(table, "base", 0, path) for table, path in paths.items()])
        return self

    def refresh(self) -> None:
        """Forget the cached catalog, to see commits of another process."""
        self._catalog_rows = None

    # reads -------------------------------------------------------------------
    def _read_path(self, table: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def read(self, table: str, date_range: tuple | None = None) -> DataFrame:
        """Current state of ``table``; an empty frame when nothing was written.

        ``date_range`` (first and last ``snapshot_date``) prunes the date
        folders of the appended price history.
        """
        schema = self.schemas[table]
        if table in APPENDED or self._entries(table, "part"):
            frames = [self._read_path(table, r.path) for r in self._entries(table, "base")]
            frames += self._appended_frames(table, date_range)
            return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], schema)
        folders = self.version_folders(table)
        return self._read_path(table, *folders) if folders else self._read_base(table)

    def _read_base(self, table: str) -> DataFrame:
        bases = self._entries(table, "base")
        if bases:
            return self._read_path(table, bases[-1].path)
        return self.spark.createDataFrame([], self.schemas[table])

    def read_appended(self, table: str, date_range: tuple | None = None) -> DataFrame:
        """Only the rows appended through this store, without the attached base; ``date_range`` as in ``read``."""
        frames = self._appended_frames(table, date_range)
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], self.schemas[table])

    def _appended_frames(self, table: str, date_range: tuple | None = None) -> list[DataFrame]:
        """What the open folder and the parts of ``table`` hold, within the dates."""
        frames, schema = [], self.schemas[table]
        path = self.open_folder(table)
        if path and APPENDED.get(table) == "snapshot_date":
            dated = T.StructType(schema.fields + [T.StructField("snapshot_date", T.DateType())])
            rows = self.spark.read.schema(dated).parquet(path)
            if date_range is not None:
                rows = rows.filter(F.col("snapshot_date").between(*date_range))
            frames.append(rows.select(*schema.fieldNames()))
        elif path:
            frames.append(self._read_path(table, path))
        parts = self.parts(table)
        if date_range is not None:
            first, last = (str(day) for day in date_range)
            parts = [p for p in parts if not part_date(p) or first <= part_date(p) <= last]
        if parts:
            frames.append(self.spark.read.schema(schema).parquet(*parts))
        return frames

    def open_folder(self, table: str) -> str | None:
        """The folder that appends to ``table`` go to now."""
        opened = self._entries(table, "append")
        return max(opened, key=lambda r: r.version).path if opened else None

    def parts(self, table: str) -> list[str]:
        gone = {r.path for r in self._entries(table, "gone")}
        return [r.path for r in self._entries(table, "part") if r.path not in gone]

    def read_snapshots_between(self, start, end) -> DataFrame:
        """Price history rows with ``start <= snapshot_timestamp <= end``.

        The bounds prune ``snapshot_date`` folders of the appended history and
        Parquet row groups of a base table.
        """
        start, end = utc_time(start), utc_time(end)
        snaps = self.read("price_snapshots", (start.date(), end.date()))
        return snaps.filter(F.col("snapshot_timestamp").between(start, end))

    # writes ------------------------------------------------------------------
    def write_version(self, table: str, df: DataFrame, key: str = "", shared: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the next version of a replaced table and commit it; return the rows as written.

        ``key`` names the step that wrote it, so that a repeat finds the state it began with. The version also has the
        rows of the ``shared`` folders, which are not written again.
        """
        version = self.latest_version(table) + 1
        path = self.write_rows(table, df, f"v{version:06d}-{key}")
        self.commit_all([(table, "version", version, p) for p in (path, *shared)])
        return self._read_path(table, path)

    def write_rows(self, table: str, df: DataFrame, name: str) -> str:
        """Write rows of a replaced table to a new folder, which counts once a version lists it."""
        path = self.new_folder(f"{self.table_dir(table)}/{name}")
        df.select(*self.schemas[table].fieldNames()).write.parquet(path)
        return path

    def state_before(self, table: str, key: str) -> DataFrame | None:
        """The newest version of ``table`` that the step ``key`` did not write itself, if there is one."""
        folders = self.version_folders(table, but_step=key)
        return self._read_path(table, *folders) if folders else None

    def read_before(self, table: str, key: str) -> DataFrame:
        """A replaced table as it was when the step ``key`` began."""
        state = self.state_before(table, key)
        return self._read_base(table) if state is None else state

    def append_once(self, frames: dict[str, DataFrame], key: str) -> dict[str, DataFrame]:
        """Add rows to several tables in one commit, unless the step ``key`` already did; return the rows as written.

        A frame may have columns beyond those of its table: they are kept in the part and returned.
        """
        done = {t: [r.path for r in self._entries(t, "part") if f"/{key}-" in r.path] for t in frames}
        fresh = {t: self.new_folder(f"{self.table_dir(t)}.parts/{key}") for t in frames if not done[t]}
        for table, path in fresh.items():
            frames[table].write.parquet(path)
        if fresh:
            self.commit_all([(table, "part", 0, path) for table, path in fresh.items()])
        return {t: self.spark.read.schema(df.schema).parquet(*(done[t] or [fresh[t]])) for t, df in frames.items()}

    def has_once(self, table: str, key: str) -> bool:
        return any(f"/{key}-" in r.path for r in self._entries(table, "part"))

    def append(self, table: str, df: DataFrame, observation=None) -> None:
        """Append ``df`` to a growing table; ``observation`` collects metrics of the write."""
        columns = self.schemas[table].fieldNames()
        partition = APPENDED[table]
        if partition == "snapshot_date":
            # One file per date for a typical hourly batch; a crowded date is split by adaptive execution.
            columns = columns + ["snapshot_date"]
            balanced = with_snapshot_date(df).hint("rebalance", "snapshot_date")
        else:
            # Ledger and quarantine appends are small; they keep the input partitioning.
            balanced = df
        # Metrics are observed above the rebalance, so they are reported even for an empty append.
        observed = balanced.observe(*observation) if observation is not None else balanced
        writer = observed.select(*columns).write.mode("append")
        if partition:
            writer = writer.partitionBy(partition)
        if self.open_folder(table) is None:
            # Open folders are listed, empty, before they get their first rows. A run that dies after such a
            # write is then seen by the next one, which would otherwise append the same rows again.
            self.commit_all([self.opened(t) for t in APPENDED if self.open_folder(t) is None])
        writer.parquet(self.open_folder(table))

    def opened(self, table: str, version: int = 0) -> tuple[str, str, int, str]:
        """A new, empty folder for appends to ``table``, as the catalog entry that puts it to use."""
        path = self.new_folder(f"{self.table_dir(table)}/open")
        files, folder = self.file_system(path)
        files.mkdirs(folder)
        return table, "append", version, path
