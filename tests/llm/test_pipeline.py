"""The corpus pipeline from tables to token ids. All texts are made up for the test."""

from __future__ import annotations

import sentencepiece

import corpus_pipeline
from cardiolens.llm.sentence_pieces import default_model
from tests.llm.test_corpus_operators import prose


def test_every_stage_takes_effect(spark, scratch):
    def junk(i):
        return "\n".join("!! ".join(line.upper().split()) + "!!" for line in prose(i, 80).split("\n"))

    passage, item = prose(900, 70), prose(901, 44)
    texts = {i: prose(i, 80) for i in range(60)} | {i: junk(i) for i in range(60, 100)}
    special = {100: prose(0, 80) + " more", 101: prose(910, 90) + "\n" + passage, 102: prose(911, 90) + "\n" + passage,
               103: prose(912, 90) + "\n" + item, 104: prose(913, 90)}
    docs = spark.createDataFrame([(i, t, len(t), "x") for i, t in (texts | special).items()], "doc_id long, text string, n_chars long, key string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(90)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    kept = {i: t for i, t in texts.items() if i < 60} | {101: special[101], 102: prose(911, 90), 104: special[104]}
    assert {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, scratch).collect()} == {i: library.encode(t) for i, t in kept.items()}


def test_no_documents(spark, scratch):
    for name, schema in (("documents", "doc_id long, text string"), ("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()
