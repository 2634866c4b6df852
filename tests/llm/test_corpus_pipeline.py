"""The corpus pipeline on small made-up documents, and its stage for similar ones."""

import random

import corpus_pipeline


def prose(rng, words):
    names = ["river", "stone", "market", "garden", "winter", "letter", "window", "bridge", "music", "harbour", "north", "little", "quiet", "walked", "found"]
    return " ".join(f"{rng.choice(names)}{rng.randrange(40)}" for _ in range(words))


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(1)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(None, a), (None, a), (3, b), (3, b), (3, c), (4, c + " end"), (5, None), (6, ""), (6, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, _doc_id int")
    left = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert left.columns == docs.columns
    got = sorted(((r.doc_id or 0, r.text or "") for r in left.collect()))
    assert got == sorted([(0, a), (3, b), (3, c), (5, ""), (6, ""), (6, "")])


def test_all_stages(spark, scratch):
    rng = random.Random(2)
    texts = [prose(rng, 80) for _ in range(30)]
    question = prose(rng, 20)
    rows = [*enumerate(texts), (30, texts[0] + " end"), (31, "too short"), (32, f"{question} {prose(rng, 40)}"), (33, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), 0) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, _id int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == list(range(30))
    spark.read.parquet(f"{scratch}/documents.parquet").limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{scratch}/{name}.parquet").write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
