"""The corpus pipeline on a small table made up for the test."""

import random

import corpus_pipeline


def test_each_stage_does_its_work(spark, documents, scratch):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(n))
    item = prose(30)
    texts = {i: prose(60) for i in range(10)} | {10: "too short", 12: f"{prose(20)} {item} {prose(20)}", 13: f"{prose(30)} ann@mail.example {prose(30)}"}
    texts |= {14: texts[3], 15: None}
    docs = documents(texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert set(left) == {*range(10), 13} and "<email>" in left[13] and left[3] == texts[3]
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(left)
