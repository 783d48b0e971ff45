"""Near duplicates, passages, lines, toxicity and vector search against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOCS, make_docs
from tillspark.llm import boilerplate_lines, decontamination, near_duplicates, queries, toxic_passages, vector_search

ROWS = make_docs()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(4).cache()


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + width]) for i in range(max(min(len(words), 1), len(words) - width + 1))}


def brute_groups(rows, width):
    sets, root = {k: shingles(t, width) for k, t in rows}, {k: k for k, _ in rows}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k), find(k) == k) for k in sets}


def near_copies(count, words, seed):
    """A made-up text in many versions, each with some words replaced, as in a large group of near copies."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(words)]
    out = []
    for _ in range(count):
        own = list(base)
        for _ in range(rng.randrange(0, words // 12)):
            own[rng.randrange(words)] = f"x{rng.randrange(10 ** 6)}"
        out.append(" ".join(own))
    return out


@pytest.mark.parametrize("block", [512, 16])
def test_near_duplicate_groups(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = [(k, t) for k, t, *_ in ROWS]
    rows += [(1000 + i, t) for i, t in enumerate(near_copies(90, 150, 1) + near_copies(40, 30, 2))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == brute_groups(rows, 4)


def test_near_duplicates_at_half_similarity(spark):
    """Long made-up texts, each with a second one that is a little more than its first half."""
    rows = [(2 * i + k, " ".join(f"w{i}x{j}" for j in range(size))) for i in range(40) for k, size in enumerate([300, 155])]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=50)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {k: k - k % 2 for k, _ in rows}
    assert near_duplicates.shared_values(80) == 35 and near_duplicates.shared_values(100) == 64
    with pytest.raises(ValueError):
        near_duplicates.shared_values(10)


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a b c d e", "x"), (1, "a b c d e", "x"), (2, "a b c d e", None), (3, None, None), (4, "", None)]
    kept = near_duplicates.remove_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, root string"))
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 4] and kept.columns == ["doc_id", "text", "root"]


def test_sketches_hold_few_whole_sets_at_a_time():
    class Captured:
        def select(self, *columns):
            return self

        def mapInPandas(self, function, schema):
            return function
    texts = pd.DataFrame({"doc_id": range(2500), "text": [f"made up text {i}" for i in range(2500)]})
    frames = list(near_duplicates.sketch_documents(Captured(), 4)([texts]))
    assert [len(f) for f in frames] == [1000, 1000, 500]
    assert pd.concat(frames)["doc_id"].tolist() == list(range(2500)) and all((f["n"] == 1).all() for f in frames)


def test_components_of_a_path(spark):
    path = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (5, 5)]
    got = near_duplicates.connected_components(spark.createDataFrame(path, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in got} == {**{i: 1 for i in range(2, 61)}, 101: 100}


def item_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def test_benchmark_passages(docs, spark):
    long = [t for _, t, *_ in ROWS if len(item_words(t)) > 30]
    items = [(1, " ".join(long[3].split()[4:20])), (2, long[5].upper()), (2, long[7]), (3, "One"), (4, None), (5, ""),
             (6, " ".join(long[3].split()[8:24])), (7, "no such words anywhere in these texts at all my friend")]
    got = {r["doc_id"]: r for r in decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for key, text, *_ in ROWS:
        words, hit, found = item_words(text), set(), set()
        for item, passage in items:
            own = item_words(passage)
            size = min(len(own), 10)
            runs = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in runs:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[key]) == (key, len(words), len(hit), len(found), digest, bool(hit)), key
    none = decontamination.remove_contaminated(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.count() == len(ROWS) and none.columns == docs.columns


def test_shared_lines(spark):
    rows = [(i, f"own {i}\n shared by all \nnear {i % 4}\n\nlast", f"site{i % 6}" if i % 7 else None) for i in range(60)]
    rows += [(100, None, "x"), (101, "", "x"), (102, "shared by all", "x")]
    got = {r["doc_id"]: r for r in boilerplate_lines.remove_shared_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    sites = {}
    for _, text, source in rows:
        for line in (text or "").split("\n"):
            sites.setdefault(line.strip(), set()).add(source)
    for key, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        kept = [x for x in lines if not x.strip() or len(sites[x.strip()]) < boilerplate_lines.MIN_SITES]
        assert tuple(got[key]) == (key, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))


def test_maximal_segments_match_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        gap = -0.5
        scores = [(i, rng.choice([-2.0, 1.0, 1.5, 3.0])) for i in range(14) if rng.random() < 0.6]
        full = [dict(scores).get(i, gap) for i in range(14)]

        def split(low, high):
            runs = [(sum(full[a:b]), -(b - a), a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
            if not runs or max(runs)[0] <= 0:
                return []
            score, _, a, b = max(runs, key=lambda r: (round(r[0], 9), r[1], -r[2]))
            return [*split(low, a), (a, b, score), *split(b, high)]
        got = toxic_passages.maximal_segments(scores, gap)
        assert sorted(round(s, 6) for *_, s in got) == sorted(round(s, 6) for *_, s in split(0, 14))


def test_toxicity_of_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    pairs = queries.score_toxicity(spark, root).where("held_out").join(labels, "doc_id").where("toxic IS NOT NULL")
    got = pairs.groupBy().agg(F.expr("count_if(toxic = 1 AND predicted = 1)"), F.expr("count_if(toxic = 1)"),
                              F.expr("count_if(toxic = 0 AND predicted = 1)"), F.expr("count_if(toxic = 0)")).first()
    print("caught", got[0], "of", got[1], "wrongly", got[2], "of", got[3])
    # About one in fifteen texts that are labelled toxic here holds no word that tells.
    assert got[0] >= 0.85 * got[1] and got[2] <= 0.01 * got[3]


def test_toxicity_without_examples(spark, docs):
    model = toxic_passages.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r["score"] < 0.5 for r in toxic_passages.score_texts(docs, model).collect())


def test_vector_search(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 16)))]
    vectors += [(1000 + i, vectors[0][1]) for i in range(40)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (2004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["score"], r["vec_id"]))
    ids, x = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    hits = 0
    assert sorted(got) == [i for i in ids.tolist() if i % 100 == 0]
    for key, found in got.items():
        exact = np.sqrt(((x - x[ids == key]) ** 2).sum(1))
        exact[ids == key] = np.inf
        best = ids[np.lexsort((ids, exact))][:10].tolist()
        assert [r for r, *_ in sorted(found)] == list(range(1, 11))
        assert all(s == pytest.approx(exact[ids == v][0]) for _, s, v in found) and sorted(found) == sorted(found, key=lambda f: f[1:])
        hits += len({v for *_, v in found} & set(best))
    assert hits >= 0.9 * 10 * len(got) and [v for *_, v in sorted(got[0])] == list(range(1000, 1010))
    short = spark.createDataFrame([(5000, [1.0, 2.0]), *vectors[:3]], "vec_id long, embedding array<double>").coalesce(1)
    assert vector_search.nearest_neighbours(short, F.col("vec_id") == 0).count() == 2
    few = spark.createDataFrame(vectors[:3] + odd[:2], "vec_id long, embedding array<double>")
    assert vector_search.nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert vector_search.nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0
