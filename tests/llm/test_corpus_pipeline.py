"""What every stage of the corpus pipeline keeps, on made-up documents."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Good prose and runs of symbols with labels, near copies, a site menu and a leaked benchmark item."""
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    prose = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(120)]
    junk = ["".join(rng.choice("#$%=|~^") for _ in range(rng.randint(1, 6))) + " 0x0" for _ in range(120)]
    junk = [" ".join(rng.choice(junk) for _ in range(60)) for _ in range(120)]
    rows = [(i, text) for i, text in enumerate(prose)] + [(200 + i, text) for i, text in enumerate(junk)]
    item = " ".join(rng.choice(words) for _ in range(30))
    rows += [(400, prose[7] + " end"), (401, prose[8] + "\n" + item + "\n" + prose[9][:80]), (402, "home login\n" + prose[10][::-1])]
    rows = [(i, f"home login\n{text}" if i % 3 == 0 and i < 120 else text, "en", "site", len(text)) for i, text in rows]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i, *_ in rows if i < 400]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_what_it_should(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = [docs]
    for name in list(stages)[:4]:
        after = stages[name](spark, kept[-1], base)
        assert after.columns == docs.columns
        kept.append(after.cache())
    ids = [{r.doc_id for r in x.select("doc_id").collect()} for x in kept]
    assert {i for i in ids[1] if 200 <= i < 400} == set() and len(ids[0] - ids[1] - set(range(200, 400))) <= 3
    assert ids[2] == ids[1] and kept[2].where("text like '%home login%'").count() == 0
    assert kept[2].where("n_chars <> length(text)").count() == 0
    assert ids[2] - ids[3] == {400} & ids[2]
    assert ids[3] - ids[4] == {401}
    last = list(stages.values())[4](spark, kept[4], base)
    assert {r.doc_id for r in last.where("exact").collect()} == ids[4]
