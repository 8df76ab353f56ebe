"""Text and vector operators against brute force, exact round trips and held-out labels, odd rows included."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflow.llm import licences, neighbours, ngram_join, personal_data, pieces, quality, shards, site_lines, suffixes, tiling

DOCS = "doc_id long, text string, source string, n long, id long, component string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, exact copies, shared passages, one of over a megabyte, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    first = [rng.choice(words) for _ in range(300)]
    out = [" ".join(first)]
    for _ in range(40):
        copy = list(first)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        out.append(" ".join(copy))
    passage = " ".join(rng.choice(words) for _ in range(60))
    out += [f"{rng.choice(words)} {passage}\n{' '.join(rng.choice(words) for _ in range(30))}" for _ in range(20)]
    out += [out[3]] * 6 + [None, "", " \t\n", "one", "One", "two words", "x" * 900, "é▁ 漢字 🙂 \x00", "a  b   c "]
    return [*out, " ".join(rng.choice(words) for _ in range(200_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", i, -i, "x") for i, t in enumerate(texts)], DOCS).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_ngram_components(docs, nothing, texts, size, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    owner = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if owner[a] != owner[b] and x and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                low, high = sorted((owner[a], owner[b]))
                owner = [low if o == high else o for o in owner]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs, size, percent).collect()}
    assert got == {i: (len(x), owner[i]) for i, x in enumerate(sets)}
    assert ngram_join.ngram_components(nothing, size, percent).count() == 0


def test_repeated_text_is_removed(docs, nothing, texts):
    seen, want = set(), {}
    for number, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            string = hash(data[start : start + 100])
            if string in seen:
                gone[start : start + 100] = True
            seen.add(string)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want[number] = (len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)), hashlib.md5(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.md5(r.kept).hexdigest()) for r in suffixes.remove_repeats(docs).collect()}
    assert got == want
    assert suffixes.remove_repeats(nothing).count() == 0


def test_shared_phrases_shorter_than_a_string_stay(spark):
    rng = random.Random(8)
    phrase = "".join(rng.choice("abcdefgh ") for _ in range(90))
    texts = ["".join(rng.choice("ijklmnop ") for _ in range(150)) + phrase + "".join(rng.choice("qrstuvwx ") for _ in range(150)) for _ in range(30)]
    kept = suffixes.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept.decode() for r in kept} == dict(enumerate(texts))


def test_reordered_benchmark_item_is_found(spark, nothing):
    item = [f"w{i}" for i in range(40)]
    rows = [
        (1, "Intro. " + " ".join(item)), (2, " ".join([*item[20:], "and", *item[:20]])), (3, " ".join(item[:20])),
        (4, " ".join(item[::-1])), (5, None), (6, ""),
    ]
    rows += [(7, "It was Too short."), (8, "short, too"), (8, "too short")]
    bench = spark.createDataFrame([(9, " ".join(item).upper()), (10, "too short"), (11, None), (12, " ")], "item_id long, text string")
    got = tiling.contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.n_covered, r.n_tiles) for r in got if r.doc_id != 8) == [(1, 9, 40, 1), (2, 9, 40, 2), (7, 10, 2, 1)]
    assert {(r.doc_id, r.item_id) for r in got if r.doc_id == 8} == {(8, 10)}
    assert tiling.contamination(nothing, bench).count() == 0


def test_tiles_do_not_overlap():
    item, text = (np.array([ord(x) for x in word], np.uint64) for word in ("abcdefgh", "abcdexcdefghabcde"))
    # The longest run takes c to h; the two words left before it are too few for a tile.
    assert tiling.tiles(item, text, 3) == [(2, 6, 6)]


def test_site_lines(spark, nothing):
    rows = [(i, f"menu \nbody {i}\n\nfoot", "a", 0, 0, "") for i in range(8)] + [(8, "menu\nx", "b", 0, 0, ""), (9, "menu", None, 0, 0, ""), (10, None, "a", 0, 0, "")]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in site_lines.drop_boilerplate(spark.createDataFrame(rows, DOCS), ratio=0.5).collect()}
    assert got == {**{i: (f"body {i}\n", 2) for i in range(8)}, 8: ("menu\nx", 0), 9: ("menu", 0), 10: (None, 0)}
    assert site_lines.drop_boilerplate(nothing).count() == 0


def test_small_sites_lose_lines_of_all_their_pages(spark):
    rows = [(i, f"menu\nbody {i}\n{'rare' if i < 3 else 'x'}", "small", 7, "d") for i in range(4)] + [(9, "menu\nalone", "one", 7, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, dropped_lines long, _drop string")
    got = site_lines.drop_boilerplate(df)
    assert sorted(got.columns) == sorted(df.columns)
    assert {r.doc_id: (r.text, r.dropped_lines, r["_drop"]) for r in got.collect()} == {
        **{i: (f"body {i}\n{'rare' if i < 3 else 'x'}", 1, "d") for i in range(4)}, 9: ("menu\nalone", 0, "d"),
    }


def test_pieces_decode_exactly_and_equal_the_library(docs, nothing, texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for chunk in (pieces.CHUNK, 700):
        encoded = pieces.encode_documents(docs, pieces.load_pieces(), chunk).cache()
        for row in encoded.collect():
            text = texts[row.doc_id] or ""
            assert row.exact
            assert "▁" in text or row.ids == model.encode(text)
        decoded = {r.doc_id: r.text for r in pieces.decode_documents(encoded, pieces.load_pieces()).collect()}
        assert decoded == {i: text or "" for i, text in enumerate(texts)}
    assert pieces.encode_documents(nothing, pieces.load_pieces()).count() == 0


def test_base_spans_equal_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(3)
    for _ in range(20_000):
        # Random characters, made up to hit the patterns.
        text = "".join(rng.choice("0123456789 ..--+()@@ab_%é") for _ in range(rng.randint(0, 45)))
        want = []
        for kind, pattern in plain.items():
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                good = {
                    "email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in match[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15,
                }[kind]
                want += [(kind, *match.span())] * good
        assert personal_data.base_spans(text) == want


def test_secrets_are_learned_from_votes(spark, nothing):
    # Made-up keys.
    rng = random.Random(1)
    keys = ["".join(rng.choice("0123456789abcdefxyz") for _ in range(32)) for _ in range(30)]
    rows = [(i, f'token = "{key}" ok') for i, key in enumerate(keys)] + [(40, "plain words only"), (41, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(df, personal_data.span_classifier(df)).collect()
    assert {r.doc_id: [x.kind for x in r.learned] for r in found} == {**{i: ["secret"] for i in range(30)}, 40: [], 41: []}
    assert personal_data.find_personal_data(nothing, personal_data.span_classifier(nothing)).count() == 0


def test_names_outside_the_word_list_are_found():
    # Made-up people.
    said = {
        "Dear Katherine Miller, thank you": "Katherine Miller", "we met Hans Müller there": "Hans Müller",
        "ask Maria García now": "Maria García", "please call José Lopez": "José Lopez",
    }
    texts = [*said, *["The sea was calm. Then it rained in New York."] * 200]
    counts = Counter(signal for text in texts for _, signal in personal_data.candidates(text, []))
    weights = personal_data.train_span_classifier(counts)
    for text in texts:
        found = [text[start:end] for (_, start, end), signal in personal_data.candidates(text, []) if personal_data.is_personal(signal, weights)]
        assert found == [said[text]] if text in said else not found


def test_licence_families(spark):
    rows = [
        (1, "some text\nReleased under the MIT License."), (2, "Licensed under the Apache License, Version 2.0."),
        (3, "Licensed under CC BY-NC 4.0."), (4, "the cat sat on the mat"), (5, None), (6, ""), (7, "All rights reserved."),
    ] + [(10 + i, f"ordinary prose number {i} about the weather and the sea\nand some more of it") for i in range(200)]
    got = licences.licence_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [(1, 1, "mit"), (2, 0, "apache-2.0"), (3, 0, "cc-by-nc"), (7, 0, "unknown")]


def test_licence_texts_headings_and_names(spark):
    said = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit", "MIT License": "mit",
        "Redistribution and use in source and binary forms, with or without": "bsd", "BSD 3-Clause License": "bsd",
        "Distributed under the GPLv3.": "gpl-3.0", "Lizenziert unter der MIT-Lizenz.": "mit",
    }
    rows = list(enumerate(said)) + [(10 + i, f"ordinary prose number {i} about the weather and the sea\nand some more of it") for i in range(200)]
    got = licences.licence_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.family for r in got} == dict(enumerate(said.values()))


def test_licence_model_learns_from_every_paragraph(spark):
    """Made-up sentences; the same ones under other ids give the same model, as none is left out."""
    rng = random.Random(6)
    words = sorted({word for line in licences.PLAIN for word in line.split()} | {"written", "version", "permission", "source"})
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(50)) for _ in range(400)]
    models = []
    for first in (0, 1_000_000):
        docs = spark.createDataFrame([(first + i, text) for i, text in enumerate(texts)], "doc_id long, text string")
        models.append(licences.train_licence_model(docs)[0])
    assert np.allclose(models[0].model.coefficientMatrix.toArray(), models[1].model.coefficientMatrix.toArray(), atol=1e-6)
    assert models[0].threshold == models[1].threshold


@pytest.mark.parametrize("count", [0, 5, 1000])
def test_shards_are_even_and_keep_groups(spark, count):
    """A third of all rows share one hub; it is larger than a shard and fills as few as it can."""
    ids = spark.range(count)
    links = ids.where("id % 3 = 0 or id % 50 < 4").select("id", F.expr("if(id % 3 = 0, -1, id div 50)").alias("hub"))
    placed = shards.balanced_shards(ids, links, 16).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert len(placed) == len({r.id for r in placed}) == count
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    sizes = [len(slots[s]) for s in range(16)]
    assert max(sizes) - min(sizes) <= 1
    if count == 1000:
        assert len({r.shard for r in placed if r.id % 3 == 0}) <= 8


@pytest.mark.parametrize("percent", [80, 100])
def test_small_groups_stay_whole_in_full_shards(spark, percent):
    """Groups of two and of four; at most one is cut at either end of a shard."""
    ids = spark.range(12_000)
    links = ids.where(f"id < {120 * percent}").select("id", F.expr("if(id < 6000, id div 2, id div 4 + 10000)").alias("hub"))
    held, sizes = defaultdict(set), defaultdict(int)
    for row in shards.balanced_shards(ids, links, 16).collect():
        sizes[row.shard] += 1
        if row.id < 120 * percent:
            held[row.id // 2 if row.id < 6000 else row.id // 4 + 10_000].add(row.shard)
    assert set(sizes.values()) == {750}
    assert sum(len(x) > 1 for x in held.values()) <= 32


def test_documents_with_common_lines_meet(spark, tmp_path):
    """Made-up texts, some of them equal; some lines link 20 documents, others the two of a pair."""
    rows = []
    for i in range(1600):
        pair, group = f"a long line that two documents hold, number {i // 2}", f"a long line that twenty documents hold, number {i // 20}"
        rows.append((i, f"{pair}\n{group}\n{i if i % 4 < 2 else 'equal'}" if i < 800 else f"text {i}"))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    shard = {r.doc_id: r.shard for r in shards.document_shards(spark, str(tmp_path)).collect()}
    assert sorted(Counter(shard.values()).values()) == [100] * 16
    assert all(shard[i] == shard[i + 1] for i in range(2, 800, 4))
    together = [max(Counter(shard[i] for i in range(first, first + 20)).values()) for first in range(0, 800, 20)]
    assert sum(together) >= 0.7 * 800


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:300] = vectors[100]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(700, None), (720, [0.0] * 16), (740, [float("nan")] * 16), (760, [None] + [1.0] * 15)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for row in neighbours.nearest(df, df.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    exact = np.array([v for _, v in rows[:600]])
    hits = 0
    for query in range(0, 600, 20):
        scores = (exact * exact[query]).sum(1)
        best = [int(i) for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
        assert len(got[query]) == 20
        assert got[query] == sorted(got[query], key=lambda x: (-x[1], x[0]))
        hits += len({i for i, _ in got[query]} & set(best))
    assert set(got) == set(range(0, 600, 20))
    assert hits >= 0.9 * 30 * 20
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_neighbours_outside_clusters_are_found(spark):
    """Six in ten vectors lie in tight clusters; the others have far neighbours and need as high a recall."""
    rng = np.random.default_rng(4)
    centres = np.repeat(rng.normal(size=(24, 64)), 100, 0)
    vectors = np.vstack([centres + 0.1 * rng.normal(size=centres.shape), rng.normal(size=(1600, 64))])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for row in neighbours.nearest(df, df.where("vec_id % 20 = 0"), 20).collect():
        got[row.query_id].add(row.vec_id)
    recall = {}
    for query in range(0, 4000, 20):
        order = np.argsort(-(vectors @ vectors[query]))
        recall[query] = len(got[query] & set(order[order != query][:20].tolist())) / 20
    assert np.mean([x for query, x in recall.items() if query < 2400]) >= 0.9
    assert np.mean([x for query, x in recall.items() if query >= 2400]) >= 0.9


def test_quality_on_held_out_labels(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    scored = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scored.where("held_out and quality is not null").select("predicted", "quality").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_quality_without_labels_or_texts(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a text")], "doc_id long, text string")
    assert [r.score for r in quality.score_quality(docs, quality.train_quality(docs, labels)).collect()] == [0.5] * 3
    assert quality.score_quality(nothing, quality.train_quality(nothing, labels)).count() == 0
