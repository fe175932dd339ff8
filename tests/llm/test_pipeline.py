"""The whole preparation of training documents on small made-up tables."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm.text import WORD_PATTERN

DOCS = "doc_id long, text string, lang string, source string, n_chars int, taken string"


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join(f"word{draw.randrange(3000)}" for _ in range(n))


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    key = "AKIA" + "Q7Z4X2M9K3J5" * 2  # made up
    item = prose("item", 40)
    texts = {i: prose(i) for i in range(120)}
    texts |= {i: "*** ### $$$ %%% " * 30 for i in range(120, 160)}  # poor
    texts[200] = texts[201] = texts[202] = prose("copied")
    texts[203] = f"{prose(203)} {item} {prose(204)}"
    texts[204] = f"{prose(205)} {key} {prose(206)}"
    rows = [(i, t, "en", "ab"[i % 2], len(t), "x") for i, t in texts.items()] + [(None, None, None, None, None, None), (205, "", "", "", 0, "")]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 120), 0) for i in range(0, 160, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    folder, docs = str(tmp_path), spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    got = {r.doc_id: r for r in kept.collect()}
    assert set(range(120)) | {204} <= set(got)
    assert not set(range(120, 160)) & set(got) and 203 not in got
    assert len({200, 201, 202} & set(got)) == 1
    assert all(got[i].text == texts[i] for i in range(120))
    assert key not in got[204].text and got[204].n_chars == len(got[204].text)

    mixed = corpus_pipeline.run(spark, folder)
    assert set(mixed.columns) == set(docs.columns)
    taken = {r.doc_id: int(r.taken) for r in mixed.collect()}
    assert set(taken) <= set(got)
    size = kept.agg(F.sum(F.regexp_count("text", F.lit(WORD_PATTERN)))).first()[0]
    assert abs(sum(taken.values()) - size) <= 2
