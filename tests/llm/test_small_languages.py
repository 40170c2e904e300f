"""Languages with few labelled documents beside a large one, on made-up words."""

from __future__ import annotations

from pegwatch.llm import language_id


def test_a_large_language_leaves_room_for_a_small_one(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MODEL_WORDS", 20)
    monkeypatch.setattr(language_id, "MODEL_GRAMS", 30)
    large = " ".join(a + b for a in "abcde" for b in "fghij")
    rows = [(i, large, "large") for i in range(30)] + [(99, "xyx yzy", "small")]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {"xyx", "yzy"} <= model.words.rows.keys() and {"x", "xyx", " yzy"} <= model.grams.rows.keys()
    assert len(model.words.rows) == 22
