"""The corpus pipeline, on a small folder of tables made up for the test."""

import random

import corpus_pipeline

EXTRA = ("kept", "draw", "log_weight", "n_words", "n_removed", "key", "a.b")


def test_stages_keep_clean_documents_and_their_columns(spark, scratch_dir):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage = text(60)
    texts = [text(80) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", text(30) + " " + passage + " " + text(30), text(30) + " " + passage + " " + text(30), "", None]
    rows = [(i, t, len(t or ""), *[f"{c}{i}" for c in EXTRA]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch_dir)
        assert left.columns == docs.columns, name
        for r in left.collect():
            assert [r[c] for c in EXTRA] == [f"{c}{r['doc_id']}" for c in EXTRA], name
    texts_left = {r["doc_id"]: r["text"] for r in left.collect()}
    assert len({0, 60} & set(texts_left)) == 1 and len({1, 61} & set(texts_left)) == 1
    assert set(range(2, 60)) <= set(texts_left)
    assert all(passage not in (t or "") for t in texts_left.values())
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in packed.collect()} == set(texts_left)
