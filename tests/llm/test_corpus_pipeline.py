"""One run of all stages over a small corpus."""

import random

import corpus_pipeline


def test_pipeline_packs_what_every_stage_keeps(spark, documents, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abdeiklmnorstu", k=6)) for _ in range(2000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    item, first, shared = text(60), text(200), text(12)
    texts = [
        first,
        first.upper(),  # the same words in other letters
        text(100) + " " + item + " " + text(100),  # holds a test item
        "12 34 !",  # no language
        None,
        f"{text(80)}\n{shared}",
        f"{shared}\n{text(80)}",  # loses its first line
        text(1500),
    ]
    documents(texts, ["xx"] * len(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {0, 5, 6, 7}
    lengths = {}
    for p in pieces:
        lengths[p.sequence_id] = lengths.get(p.sequence_id, 0) + p.length
    assert max(lengths.values()) <= 1024
