"""Similar sets of very different sizes, on made-up words."""

from __future__ import annotations

import pytest

from pegwatch.llm import jaccard_join


@pytest.mark.parametrize("percent, linked", [(50, 2), (51, 1), (25, 3), (90, 1)])
def test_small_sets_meet_the_large_ones_that_hold_them(spark, percent, linked):
    """Sets of 10, 20 and 40 three-word runs, each inside the next."""
    words = [f"w{i}" for i in range(42)]
    rows = [(i, " ".join(words[: n + 2])) for i, n in enumerate((10, 20, 40))]
    if linked == 2:
        rows.pop()
    rows.append((9, " ".join(f"x{i}" for i in range(20))))
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, percent).collect()
    assert sum(r.component_id == 0 for r in found) == linked
