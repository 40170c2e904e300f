"""Language identification by known words, with a backoff to character n-grams for unseen ones."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pegwatch.llm.tables import written

FIT_ROWS = 5_000  # documents to learn from, at most about so many for each language
MODEL_WORDS = 100_000  # most frequent words kept of each language
MODEL_GRAMS = 100_000  # most frequent character n-grams kept of each language
LONGEST_GRAM = 4
UNKNOWN = "und"
_WORDS = regex.compile(r"\p{L}+")


class KeyShares:
    """Smoothed log shares of keys (words or n-grams) in each language.

    A count is kept only where a language has the key, so the size follows the languages' own vocabularies and
    not their number times all keys. N-grams of each length are a distribution of their own.
    """

    def __init__(self, counts: pa.Table, languages: int):
        """``counts`` has rows ``key, kind, language, n`` in the order of their keys."""
        coded = counts.column("key").combine_chunks().dictionary_encode()
        language, kind, n = (counts.column(name).to_numpy() for name in ("language", "kind", "n"))
        self.keys, self.languages = coded.dictionary, languages
        rows = coded.indices.to_numpy()
        self.starts = np.searchsorted(rows, np.arange(len(self.keys) + 1))
        self.kind = kind[self.starts[:-1]].astype(np.int8)
        self.language = language.astype(np.int16)
        self.more = np.log1p(2.0 * n)  # what n adds to the log share of a key not seen: log((n + 0.5) / 0.5)
        kinds = int(kind.max(initial=0)) + 1
        totals = np.bincount(kind * languages + language, n, kinds * languages).reshape(kinds, languages)
        totals += 0.5 * np.bincount(self.kind, minlength=kinds)[:, None] + (totals.sum(axis=1) == 0)[:, None]
        self.unseen = np.log(0.5 / totals)

    def __getstate__(self):
        return {name: value for name, value in self.__dict__.items() if name != "rows"}

    @cached_property
    def rows(self) -> dict[str, int]:
        return dict(zip(self.keys.to_pylist(), range(len(self.keys))))

    def total(self, rows: np.ndarray) -> np.ndarray:
        """The sum of the log shares of the keys in ``rows``, for each language."""
        first, sizes = self.starts[rows], self.starts[rows + 1] - self.starts[rows]
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        seen = np.bincount(self.language[at], self.more[at], self.languages)
        return seen + np.bincount(self.kind[rows], minlength=len(self.unseen)) @ self.unseen


class LanguageModel:
    """Log frequencies of words and character n-grams in each language."""

    def __init__(self, languages: list[str], words: KeyShares | None = None, grams: KeyShares | None = None):
        self.languages, self.words, self.grams = languages, words, grams

    def of_unseen(self, word: str) -> np.ndarray:
        """Mean over the known n-grams of the greatest length that has any; no evidence without one."""
        framed = f" {word} "
        for n in range(min(LONGEST_GRAM, len(framed)), 0, -1):
            known = [g for i in range(len(framed) - n + 1) if (g := self.grams.rows.get(framed[i : i + n])) is not None]
            if known:
                return self.grams.total(np.array(known)) / len(known)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 without a letter."""
        words = _WORDS.findall((text or "").lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0
        rows = np.fromiter(map(self.words.rows.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        total = self.words.total(rows[rows >= 0])
        for i in np.flatnonzero(rows < 0).tolist():
            total += self.of_unseen(words[i])
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from ``doc_id, text, lang`` rows; rows without a language are ignored.

    At most about ``fit_rows`` documents of each language are used, chosen by a hash of their id, whole texts
    each. The model keeps the ``MODEL_WORDS`` most frequent words and ``MODEL_GRAMS`` n-grams of each language, so that a
    language with many documents can't push out another's.
    """
    rows = labelled.where("lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("docs"))
    languages = sorted(r.lang for r in sizes.select("lang").collect())
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("docs") < F.lit(fit_rows * 1_000_000)
    sample = rows.join(F.broadcast(sizes), "lang").where(share)
    words = sample.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("key"))
    words = written(words.groupBy("lang", "key").agg(F.count("*").alias("n")), "language-words")
    framed = F.concat(F.lit(" "), "key", F.lit(" "))
    length = F.char_length(framed)
    grams = [
        F.transform(F.sequence(F.lit(1), length - n + 1), lambda i: F.substring(framed, i, F.lit(n)))
        for n in range(1, LONGEST_GRAM)
    ]
    longest = F.when(
        length >= LONGEST_GRAM,
        F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), length - LONGEST_GRAM + 1)), lambda i: F.substring(framed, i, F.lit(LONGEST_GRAM))),
    ).otherwise(F.array().cast("array<string>"))
    grams = words.select("lang", "n", F.explode(F.concat(*grams, longest)).alias("key"))
    grams = written(grams.groupBy("lang", "key").agg(F.sum("n").alias("n")), "language-grams")

    if not languages:
        return LanguageModel([])
    numbers = F.array(*map(F.lit, languages))

    def top(counts: DataFrame, most: int, kind: Column) -> KeyShares:
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
        kept = counts.withColumn("rank", rank).where(F.col("rank") <= most).select("key").distinct()
        language = F.array_position(numbers, F.col("lang")) - 1
        found = counts.join(kept, "key", "left_semi").select("key", kind.alias("kind"), language.alias("language"), "n")
        return KeyShares(found.orderBy("key", "language").toArrow(), len(languages))

    return LanguageModel(languages, top(words, MODEL_WORDS, F.lit(0)), top(grams, MODEL_GRAMS, F.char_length("key")))


def language_of(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function that predicts the language of a text: ``struct<lang_pred, score>``.

    The text alone decides. Texts without a letter (null and empty ones too) get ``und`` with score 0. Ties go to
    the language that comes first in alphabetical order.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [sent.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], names=["lang_pred", "score"]
        )

    return lambda text: predict(text.cast("string"))


def recognised(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns included, whose language is recognised.

    Learns from the rows that have a ``lang``. Without any such row there is nothing to judge by, and all rows stay.
    """
    model = fit(docs)
    return docs.where(language_of(model)(F.col("text"))["score"] >= least_score) if model.languages else docs


def held_out_fold():
    """One document in five, by a checksum of its id, is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    language = language_of(fit(docs.where(~held_out_fold())))
    return docs.select("doc_id", held_out_fold().alias("held_out"), language(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
