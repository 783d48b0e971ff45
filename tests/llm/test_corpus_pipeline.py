"""The corpus pipeline's stages on small invented tables, one after the other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.rows import DOCS, make_docs
from tillspark.llm.text import stage

ROWS = make_docs()


def invented_text(rng, marks=()):
    """Random letters stand in for words. ``marks`` are made-up words that stand in for insults."""
    words = ["".join(rng.choices("ghijklmnop", k=7)) for _ in range(60)]
    for mark in marks:
        words[rng.randrange(60)] = mark
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with documents, labels and benchmark, and the ids of toxic, copied and leaked documents."""
    rng = random.Random(8)
    marks = ["zzarbl", "zzkorf", "zzwimp", "zzolgo"]
    toxic = [(5000 + i, invented_text(rng, marks * 2)) for i in range(80)]
    clean = [(6000 + i, invented_text(rng)) for i in range(160)]
    passage = " ".join(clean[0][1].split()[:15])
    leaked = [(7000 + i, f"{invented_text(rng)} {passage.upper()} {invented_text(rng)}") for i in range(3)]
    copies = [(8000 + i, f"{clean[9][1]} more{i}") for i in range(40)]
    more = [(k, t, "en", "made", len(t), None) for k, t in toxic + clean[1:] + leaked + copies]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS + more + more[-1:] + [more[90]] * 2, DOCS).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(k, 1) for k, _ in toxic[:60]] + [(k, 0) for k, _ in clean[:120]] + [(toxic[70][0], None), (None, 1), (1, 0)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, {k for k, _ in toxic}, {k for k, _ in copies}, {k for k, _ in leaked}


def test_each_stage_does_its_part(spark, corpus):
    root, toxic, copies, leaked = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before, kept = docs.columns, Counter(r["doc_id"] for r in docs.select("doc_id").collect()), {}
    for name, apply in corpus_pipeline.STAGES:
        docs = stage(apply(spark, docs, root), "one-stage")
        kept[name] = Counter(r["doc_id"] for r in docs.select("doc_id").collect())
        if name != "shards":
            assert docs.columns == columns
        if name == "decontamination":
            texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(before) - set(kept["toxicity"]) == toxic
    single = kept["near duplicates"]
    assert max(single.values()) == 1 and not copies & set(single) and 6009 in single
    assert set(range(6001, 6160)) <= set(single) and leaked <= set(single)
    assert set(single) - set(kept["decontamination"]) == leaked
    assert set(kept["mixture"]) <= {k for k, t in texts.items() if re.search(r"[^\x20\x09-\x0D]", t or "")}
    assert kept["shards"] == kept["mixture"]
    places = [(r["shard"], r["slot"]) for r in docs.select("shard", "slot").collect()]
    assert len(set(places)) == len(places) and {s for s, _ in places} <= set(range(40))


def test_pipeline_of_empty_tables(spark, tmp_path):
    root = str(tmp_path)
    for name, columns in {"documents": DOCS, "labels": "doc_id long, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{root}/{name}.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0


@pytest.mark.parametrize("name", ["toxicity", "near duplicates"])
def test_long_texts_reach_python_a_few_megabytes_at_a_time(spark, corpus, name):
    def letters(batches):
        for pdf in batches:
            yield pdf[["text"]].agg(lambda texts: texts.str.len().sum()).to_frame("n")
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    dict(corpus_pipeline.STAGES)[name](spark, docs, corpus[0])
    texts = spark.range(0, 200, 1, 1).selectExpr("repeat(cast(id % 10 as string), 100000) AS text")
    sizes = [r["n"] for r in texts.mapInPandas(letters, "n long").collect()]
    assert sum(sizes) >= 20_000_000 and max(sizes) <= 5_000_000
