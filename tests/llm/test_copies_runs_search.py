"""Exact copies, repeated words and ranked search against brute force, odd rows included. All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflow.llm import exact_copies, lexical_search, word_runs

#: Columns with names that the operators use inside.
DOCS = "doc_id long, text string, key string, owner long, place long, runs string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["the", "The", "sea", "See", "été", "ÉTÉ", "漢字", "x", "7", "over", "a-b", "c", "d_e", "fox."]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 40))) for _ in range(150)]
    texts += ["one text that many share"] * 120 + [None, "", "", " \t\n", "x" * 300_000, "x" * 300_000]
    texts += ["the sea " * 5, "a b c " * 9 + "a", "\n".join(["x"] * 30), "b " + "a a b " * 6 + "c c c c c c", "the sea " * 60_000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "k", 1, 2, "r") for i, t in rows], DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("key", [F.xxhash64, lambda text: (F.length(text) % 3).cast("long")])
def test_copies_are_found_even_if_keys_collide(docs, nothing, rows, key):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    want = [
        (i, max(same := groups[text or ""]), len(same), i == max(same), hashlib.sha256((text or "").encode()).hexdigest())
        for i, text in rows
    ]
    assert sorted(tuple(r) for r in exact_copies.copy_groups(docs, key, bucket_bytes=1000).collect()) == want
    assert exact_copies.copy_groups(nothing, key).count() == 0


def test_repeated_and_nameless_rows_count_each(spark):
    twice = spark.createDataFrame([(1, "a"), (5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.copy_groups(twice).collect())
    assert got == Counter({
        (1, 5, 4, False): 1, (5, 5, 4, True): 1, (5, 5, 4, False): 1, (None, 5, 4, False): 1, (None, None, 1, True): 2,
    })


def test_only_overfull_buckets_are_split():
    loads = np.zeros(1 << exact_copies.MOST_BITS, np.int64)
    loads[:4] = 10
    bucket = exact_copies.split_buckets(loads, least=4, capacity=10)
    assert (np.diff(bucket) >= 0).all() and len(set(bucket[:4].tolist())) == 4
    assert (np.bincount(bucket, loads) <= 10).all() and bucket[-1] < 32


def _runs(words, periods=4, least=6):
    found = {}
    for period in range(1, len(words) // periods + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(least, periods * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_and_collapsed_text(docs, nothing, rows):
    got = {r.doc_id: r for r in word_runs.collapse_runs(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = [(0, len(words), 2)] if len(words) > 10_000 else _runs(words)
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].text == " ".join(word for k, word in enumerate(words) if k not in gone)
    assert word_runs.collapse_runs(nothing).count() == 0


def test_runs_of_random_words():
    rng = random.Random(3)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 5)):
            text = [rng.randrange(rng.randint(1, 3)) for _ in range(rng.randint(0, 50))]
            texts.append(text + text[: rng.randint(1, 7)] * rng.randint(0, 8) + text[: rng.randint(0, 5)])
        owners = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        got = word_runs.word_runs(np.array(sum(texts, []), np.int64), owners, len(texts), 4, 6)
        assert [tuple(x) for x in got.tolist()] == [(i, *run) for i, text in enumerate(texts) for run in _runs(text)]


@pytest.mark.parametrize(("top", "postings"), [(3, 40), (50, 1 << 22)])
def test_ranked_search(spark, docs, nothing, rows, monkeypatch, top, postings):
    items = [(1, "The sea, the SEE"), (2, "été x"), (3, None), (4, "unheard"), (5, "share"), (5, "many fox"), (None, "x"), (6, "")]
    table = spark.createDataFrame([(i, t, "y") for i, t in items], "item_id long, text string, doc_id string")

    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    held = [(i, Counter(terms(text))) for i, text in rows]
    many, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    holding = Counter(term for _, c in held for term in c)
    wanted = defaultdict(set)
    for i, text in items:
        wanted[i].update(terms(text))
    want = []
    for item in range(1, 7):
        scores = []
        for i, c in held:
            measure = 50 + 50 * c.total() * many // length
            score = sum(
                math.floor(1000 * math.log((2 * many + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * measure))
                for t in wanted[item] if t in c
            )
            scores += [(-score, i)] if score else []
        want += [(item, place, i, -score) for place, (score, i) in enumerate(sorted(scores)[:top], 1)]
    got = lexical_search.ranked_search(docs, table, top)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert lexical_search.ranked_search(nothing, table, top).count() == 0
    assert lexical_search.ranked_search(docs, table.limit(0), top).count() == 0
    monkeypatch.setattr(lexical_search, "POSTINGS", postings)
    lists = lexical_search._Best([np.arange(3)], top)
    rng = np.random.default_rng(top)
    for part in range(3):
        pairs = np.unique(rng.integers(0, 300, 400))
        impacts = rng.integers(1, 9, len(pairs))
        lists.read(np.arange(100) + 100 * part, pairs // 3, pairs % 3, impacts)
        total = np.bincount(pairs // 3, impacts, 100).astype(int) if not part else np.append(total, np.bincount(pairs // 3, impacts, 100).astype(int))
    order = np.lexsort((np.arange(300), -total))[:top]
    assert lists.ids[0].tolist() == order[total[order] > 0].tolist()
