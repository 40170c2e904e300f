"""Work tables and key filters that the corpus operators share."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pegwatch.llm import jaccard_join, tables
from pegwatch.llm.decontaminate import TestItems as Items
from pegwatch.llm.key_filter import KeyFilter
from pegwatch.llm.tables import RELEASE_SHUFFLES, WorkTables
from pegwatch.llm.words import word_hashes


def test_only_own_tables_are_removed(spark):
    work, other = WorkTables(), WorkTables()
    first, second = work.write(spark.range(5), "a"), work.write(spark.range(7), "b")
    kept = other.write(spark.range(3), "c")
    folders = [os.path.dirname(t.inputFiles()[0]).removeprefix("file://") for t in (first, second, kept)]
    work.remove(first)
    work.remove(kept)
    assert [os.path.exists(f) for f in folders] == [False, True, True]
    work.remove()
    assert [os.path.exists(f) for f in folders] == [False, False, True]
    assert kept.count() == 3


def test_the_session_keeps_its_setting(spark):
    before = spark.conf.get(RELEASE_SHUFFLES)
    table = WorkTables().write(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert table.count() == 7 and spark.conf.get(RELEASE_SHUFFLES) == before


def test_key_filter_passes_every_key_of_its_table(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("key"))
    own = keys.toArrow().column("key").to_numpy().view(np.uint64)
    others = spark.range(20_000, 40_000).select(F.xxhash64("id").alias("key")).toArrow().column("key").to_numpy().view(np.uint64)
    found = KeyFilter(keys)
    assert found.passes(own).all()
    assert found.passes(others).mean() < 0.1
    assert not KeyFilter(keys.limit(0)).passes(own).any()


def test_an_item_of_equal_words_has_one_seed():
    items = Items([1, 2], ["so " * 400, "so " * 10], 5)
    hashes, owners, _ = items.seeds[5]
    assert len(hashes) == 2 and sorted(owners.tolist()) == [0, 1]
    found = list(items.matches(*word_hashes(pa.array(["so " * 400]))))
    assert [(row, item, covered) for row, item, covered, _ in found] == [(0, 0, 400), (0, 1, 10)]


def test_many_rows_never_pass_through_the_driver(spark, monkeypatch):
    """Rows over the limit are joined by a shuffle, though their files are small, with the same groups."""
    monkeypatch.setattr(tables, "SENT_ROWS", 3)
    ids = tables.written(spark.range(10), "ids")
    plan = spark.range(50).join(tables.sent_if_small(ids), "id")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
    # Texts made up for the test: six families of copies that may differ in their last word.
    rows = [(10 * f + c, " ".join([*(f"w{f}-{i}" for i in range(60)), f"end{c // 2}"])) for f in range(6) for c in range(4)]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 10 * 10 for i, _ in rows}
