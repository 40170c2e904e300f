"""Session settings, the reporting time and shared scratch folders."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch import rules

# Settings the operators rely on: UTC timestamps and adaptive execution.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pegwatch", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def require_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every hour, date and day boundary of pegwatch is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def utc_time(value: dt.datetime) -> dt.datetime:
    """A collected timestamp as UTC.

    Spark hands timestamps to Python as naive times of the process's own zone; hours and dates must not be
    taken from those.
    """
    return value.astimezone(dt.timezone.utc)


def as_of_literal(spark: SparkSession, as_of: str | dt.datetime | None = None) -> Column:
    """The reporting time as a timestamp literal.

    An explicit value wins; otherwise the session setting ``pegwatch.as_of``;
    otherwise the default cut-off of the rules.
    """
    if as_of is None:
        as_of = spark.conf.get(rules.AS_OF_CONF_KEY, None) or rules.DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        as_of = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(as_of)))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Lineage is cut and intermediate tables are written below it, never on a
    machine-local temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pegwatch writes its work tables below it")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD checkpoints at the configured shared folder when only the setting is present."""
    if spark.sparkContext.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set")
        spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/pegwatch/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result feeds several writes, so that a lost executor never
    recomputes it against tables the job has already changed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the planner picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
