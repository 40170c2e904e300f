"""The whole hourly run: ingest the landed pages, refresh the classifications, publish the asset view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch import rules
from pegwatch.operators import analytics as A
from pegwatch.plans.classification import run_reliability_migration
from pegwatch.plans.ingest import ingest_pages, store_for
from pegwatch.session import utc_time
from pegwatch.sources.store import MarketStore
from pegwatch.sources.tables import read_tables


def refresh_market(store: MarketStore, pages: DataFrame, view_name: str = A.DEFAULT_VIEW) -> DataFrame:
    """Bring ``store`` up to date with ``pages`` and publish the asset view over it as ``view_name``.

    Each step reads what the one before it wrote, so an asset first seen in the pages can be classified in the same
    run. Flags are judged as of the latest fetch. A batch without a good page is logged and stops nothing; running
    again with the same pages inserts nothing and returns the same rows.
    """
    ingest_pages(store, pages)
    latest = pages.agg(F.max("fetched_at")).first()[0]
    as_of = utc_time(latest) if latest else rules.DEFAULT_AS_OF
    return run_reliability_migration(store, as_of, view_name).analytics


def market_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole hourly job over the pages and tables of ``root`` into a new store; return the asset view."""
    pages = read_tables(spark, root, "market_pages")["market_pages"]
    return refresh_market(store_for(spark, root, "market-refresh"), pages)
