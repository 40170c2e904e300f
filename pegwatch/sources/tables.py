"""Reading stored tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch import schemas
from pegwatch.session import require_utc


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema (no inference), in a UTC session."""
    require_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with the schema of table ``name``: a table not yet written."""
    return spark.createDataFrame([], schemas.TABLES[name])


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables of a ``<name>.parquet`` folder."""
    return {name: read_table(spark, table_path(root, name), name) for name in names}


def with_snapshot_date(snapshots: DataFrame) -> DataFrame:
    """Add the UTC ``snapshot_date`` partition column of the price history."""
    return snapshots.withColumn("snapshot_date", F.to_date("snapshot_timestamp"))
