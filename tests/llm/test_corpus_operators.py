"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pegwatch.llm import byte_bpe, decontaminate, exact_dedup, jaccard_join, language_id, repeated_text, shard_tree
from pegwatch.llm import token_files, url_filter
from pegwatch.llm.tables import connected_components

WORDS = "red blue Green tree HOUSE river stone cloud été größe".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def made_up_texts() -> list[str | None]:
    """Copies, near copies, repeats inside a text, and odd rows."""
    rng = random.Random(7)
    base = [sentence(rng, n) for n in (3, 8, 40, 60, 200, 900)]
    near = [" ".join(w if rng.random() > 0.01 else "other" for w in base[4].split()) for _ in range(12)]
    odd = [None, "", " \t\n", "a", "A", "one two", "One  two\n", base[2] + " " + base[2], "ab" * 150, "x" * 5000, "\x1f \x85  "]
    return [*base, *near, *odd, base[3].replace(" ", "\n "), base[3], base[5] + " end", None]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "clash", 1) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, component long").repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def components(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_exact_copies(docs, no_docs, texts):
    def bare(text):
        return "".join(c for c in text or "" if c not in " \t\n\v\f\r")

    found = by_id(exact_dedup.duplicate_groups(docs))
    assert found.keys() == texts.keys()
    for i, row in found.items():
        group = [j for j in texts if bare(texts[j]) == bare(texts[i])]
        best = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (row.keep_id, row.group_size, row.kept) == (best, len(group), best == i)
        assert row.text_sha256 == hashlib.sha256(bare(texts[i]).encode()).hexdigest()
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and set(by_id(kept)) == {i for i, r in found.items() if r.kept}
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_groups(docs, no_docs, texts, n, percent):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    links = [
        (a, b)
        for a, b in itertools.combinations(texts, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = components(links, texts)
    found = by_id(jaccard_join.similar_groups(docs, n, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), expected[i]) for i in texts}
    assert jaccard_join.similar_groups(no_docs, n, percent).count() == 0


def test_components_of_stars_and_chains(spark):
    edges = [(1, i) for i in range(100, 400)] + [(i, i + 1) for i in range(500, 560)] + [(400, 399), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = components(edges, {n for e in edges for n in e})
    assert found == {n: c for n, c in expected.items() if n != 7}


def test_repeated_runs_are_removed(docs, no_docs, texts):
    found, seen = by_id(repeated_text.without_repeats(docs)), set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), gone.sum(), runs)
        assert bytes(row.kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert repeated_text.without_repeats(no_docs).count() == 0


def test_stretches_are_chosen_where_they_are_cut(spark, monkeypatch):
    """No stretch is shuffled, and no seed sent as a table, to find those that may repeat."""
    plans, real = [], repeated_text.written

    def noted(df, name):
        if name == "repeated-stretches":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df, name)

    monkeypatch.setattr(repeated_text, "written", noted)
    line = "a line that two documents share, " * 5
    docs = spark.createDataFrame([(1, "one " + line), (2, "two " + line + "and more"), (3, "nothing in common")], "doc_id long, text string")
    left = {row.doc_id: row.n_removed for row in repeated_text.without_repeats(docs).collect()}
    assert left[2] >= len(line) and left[3] == 0
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


@pytest.mark.parametrize("orders", [range(1), range(1, 7)])
def test_equal_runs_share_a_seed_and_few_seeds_are_hashed(monkeypatch, orders):
    """Each run of 100 bytes within a row lies in one stretch; hashing every seed in full would take most of the time."""
    rng, hashed, mix = random.Random(4), [], repeated_text.mix
    monkeypatch.setattr(repeated_text, "mix", lambda x: hashed.append(len(x)) or mix(x))
    line = sentence(rng, 60).encode()
    texts = [sentence(rng, 9000).encode() + line, b"", b"short", line, b"x" * 99, line + sentence(rng, 9000).encode(), b"y" * 100]
    data, rows = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    found, seeds = Counter(), {}
    for seed, row, start, size, _ in (x for part in repeated_text.stretches(data, rows, 100, orders) for x in zip(*part)):
        for at in range(start, start + size - 99):
            found[row, at] += 1
            seeds.setdefault(texts[row][at : at + 100], set()).add(seed)
    assert found == {(i, at): 1 for i, text in enumerate(texts) for at in range(len(text) - 99)}
    assert all(len(own) == 1 for own in seeds.values())
    assert sum(hashed) < len(orders) * len(data) / 2


def test_runs_shared_by_sorted_neighbours():
    parts = [b"x" * 40 + b"one", b"\0" * 35, b"two" + b"x" * 36, b"\0" * 33]
    text, seen, expected, place = b"\xff".join(parts), set(), [], 0
    for part in parts:
        for start in range(len(part) - 31):
            run = part[start : start + 32]
            expected += [place + start] if run in seen else []
            seen.add(run)
        place += len(part) + 1
    assert place == len(text) + 1 and repeated_text.earlier_runs(parts, 32).tolist() == expected


def test_suffix_arrays():
    rng = random.Random(3)
    for _ in range(200):
        text = [rng.randint(1, 3) for _ in range(rng.randint(0, 50))] + [0]
        assert repeated_text.suffix_array(text, 4) == sorted(range(len(text)), key=lambda i: text[i:])


def test_token_round_trip(docs, no_docs, texts):
    import tiktoken

    path = byte_bpe.rank_file()
    ranks = byte_bpe.Vocabulary(byte_bpe.read_ranks(path)).ranks
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for i, row in by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path)).items():
        assert row.ids == other.encode_ordinary(texts[i] or "")
        assert bytes(row.decoded) == (texts[i] or "").encode()
    assert byte_bpe.encode_texts(no_docs, path).count() == 0
    one_pass = byte_bpe.encode_texts(docs, path, with_decoded=True)
    assert by_id(one_pass) == by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path))


def test_language_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    rows = language_id.document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_texts_without_letters_have_no_language(spark, docs):
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "xx").otherwise("yy"))
    language = language_id.language_of(language_id.fit(labelled))
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert [tuple(r.found) for r in odd.select(language(F.col("text")).alias("found")).collect()] == [("und", 0.0)] * 3
    assert language_id.recognised(labelled.withColumn("lang", F.lit(None).cast("string"))).count() == docs.count()


def tree_gain(texts, held_out):
    """What contexts add to the log10 score of each text, by plain counting, and the length of the longest one."""
    streams = {i: [None, *(text or "").encode().lower().split(), None] for i, text in texts.items()}
    train = [s for i, s in streams.items() if i not in held_out]
    words = Counter(w for s in train for w in s[1:])
    scale = sum(words.values()) + 0.5 * (len(words) + 1)
    kept = {}

    def chance(context, word):
        if not context:
            return (words[word] + 0.5) / scale
        if context not in kept:
            return chance(context[1:], word)
        direct, rest = kept[context]
        return direct.get(word, 0) + rest * chance(context[1:], word)

    for k in itertools.count(1):
        followers, shorter = {}, len(kept)
        for s in train:
            for i in range(k, len(s)):
                followers.setdefault(tuple(s[i - k : i]), Counter())[s[i]] += 1
        for context, counts in followers.items():
            total, stored = counts.total(), {w: n for w, n in counts.items() if n > 1}
            direct = {w: (n - 0.5) / total for w, n in stored.items()}
            rest = max(1 - sum(direct.values()), 1e-12)
            gain = (total - sum(stored.values())) * math.log(rest)
            for w, n in stored.items():
                before = chance(context[1:], w)
                gain += n * math.log((direct[w] + rest * before) / before)
            if stored and gain > 2 * len(stored):
                kept[context] = direct, rest
        if len(kept) == shorter:
            break
    return {
        i: sum(math.log10(chance(tuple(s[max(0, j - k) : j]), s[j]) / chance((), s[j])) for j in range(1, len(s)))
        for i, s in streams.items()
    }, k - 1


def test_benchmark_passages_also_reordered(spark):
    rng = random.Random(11)
    item = sentence(rng, 40).replace("ß", "s").split()  # ß has no single upper-case letter
    filler = sentence(rng, 300)
    rows = [
        (0, f"{filler} {' '.join(item).upper()} {filler}"),
        (1, f"{' '.join(item[20:])} between {filler} {' '.join(item[:20])}"),
        (2, f"{filler} {' '.join(item[:12])}"),
        (3, None),
        (4, ""),
        (5, "four words in all"),
    ]
    found = decontaminate.benchmark_matches(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "Four words in ALL")], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id, r.tiles) for r in found.collect()} == {(0, 9, 1), (1, 9, 2), (5, 7, 1)}


def test_shards_grow_into_the_new_one_only(docs, no_docs, spark):
    ids = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = shard_tree.shard_documents(ids, shard_tree.even_tree(24)).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.size == 10 and r.grown_shard in (r.shard, 24)
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_tree.shard_documents(docs, shard_tree.even_tree(24)).count() == docs.count()
    assert shard_tree.shard_documents(no_docs, shard_tree.even_tree(24)).count() == 0


def test_url_verdicts_follow_redirects(spark):
    urls = ["http://A.bad.org/x", "http://good.net/y?q", "http://alias.net/z", "http://far.net/", "http://free.net/", None, "nothing"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("good.net", "/y", "allow")], "host string, path string, action string")
    links = [(urls[2], urls[0]), ("http://hop.net/", urls[2]), ("http://hop.net/", urls[3])]
    links = spark.createDataFrame(links, "from_url string, to_url string")
    found = {r.page_id: r for r in url_filter.judge_pages(pages, rules, links).collect()}
    assert [found[i].verdict for i in range(7)] == ["block", "allow", "block", "block", "allow", "allow", "allow"]
    assert (found[0].host, found[0].path, found[0].rule, found[5].host) == ("a.bad.org", "/x", "bad.org/", "")


def test_documents_in_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "GROUP_BLOCKS", 3)
    rng, expected = random.Random(5), {}
    for k in range(8):
        tokens = [rng.choice([0, 1, 2, 3] if k % 2 else [0, *range(1, 20)]) for _ in range(rng.randrange(200))]
        np.array(tokens, dtype="<u2").tofile(tmp_path / f"{k}.bin")
        runs = "".join("|" if t == 0 else "x" for t in tokens).split("|")
        lengths = [len(run) for run in runs]
        expected |= {(f"{k}.bin", i): n for i, n in enumerate(lengths if lengths[-1] else lengths[:-1])}
    found = token_files.document_lengths(token_files.token_blocks(spark, str(tmp_path), block_bytes=8), 0).collect()
    assert {(os.path.basename(r.file), r.position): r.n_tokens for r in found} == expected
