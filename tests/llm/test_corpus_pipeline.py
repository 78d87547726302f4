"""Each stage of the corpus pipeline on small made-up documents, odd ones among them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents and labels: good prose, junk, copies, shared lines and passages, null, empty, a repeated text."""
    pick = random.Random(6)
    words = [a + b for a in "ka mo ri tu sel van".split() for b in "do pen lis gar mut fo".split()]
    say = lambda n: " ".join(pick.choice(words) for _ in range(n))
    line, passage, copied = say(12), say(40), say(150)
    texts = [f"{say(60)}\n\n  {say(30)}" for _ in range(60)] + ["$$ ## 99 " * pick.randint(10, 40) for _ in range(40)]
    texts += [copied, copied, copied + " end", f"{say(50)}\n{line}\n{say(50)}", f"{say(50)}\n{line}\n{say(50)}", f"{say(60)}\n{passage}\n{say(60)}", f"{say(60)}\n{passage}\n{say(60)}", None, "", " \n "]
    rows = [(i, x, None if i % 5 else "en", "s", None if x is None else len(x)) for i, x in enumerate(texts)]
    out = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{out}/documents.parquet")
    labels = [(i, int(i < 60 or i >= 100), 0) for i in range(0, 107) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return str(out)


def texts_of(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = texts_of(docs)
    stage = dict(corpus_pipeline.STAGES)
    for name in list(stage)[:4]:
        out = stage[name](spark, docs, folder)
        assert out.schema == docs.schema
        assert stage[name](spark, docs.limit(0), folder).count() == 0
    good = texts_of(stage["quality classifier"](spark, docs, folder))
    assert set(range(60)) <= set(good) and not set(range(60, 100)) & set(good)
    lines = texts_of(stage["line dedup"](spark, docs, folder))
    assert lines[103] == before[103] and lines[104] == "\n".join(before[104].split("\n")[::2])
    kept = set(texts_of(stage["near-duplicate dedup"](spark, docs, folder)))
    assert 100 in kept and not {101, 102} & kept and {*range(60), 103, 104, 105, 106, 107, 108, 109} <= kept
    cut = texts_of(stage["substring dedup"](spark, docs, folder))
    assert cut[105] == before[105] and cut[106] == "\n".join(before[106].split("\n")[::2])
    assert all(cut[i] == before[i] for i in range(60)), "line breaks and indentation stay"


def test_whole_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    found = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert set(range(60)) <= found and not {*range(60, 100), 101, 102} & found
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"))
    assert filled.agg(F.max("tokens")).first()[0] <= 1024
