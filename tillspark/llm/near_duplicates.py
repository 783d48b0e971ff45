"""Group near-duplicate documents with bottom-k sketches from one hash function.

1. A text's set is its distinct word shingles. The sketch is the set's smallest hash values.
   Texts with equal sets form a class; from here on the class's first document stands for it.
2. Each document is listed under its rarest sketch values, as many as it takes for two similar
   documents to share a list. Values of passages that many documents quote are left out that way,
   unless the passage is most of the document. Lists with the same members are kept once.
3. Within a list, overlaps of the union sketches pick the candidates, and the full sets decide.
   Each list returns links that connect what belongs together, not all pairs. Long lists are
   dealt out as pairs of blocks.
4. Links are merged to components by alternating star contractions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillspark.llm.text import shingle_hashes, stage
from tillspark.session import use_small_batches

SKETCH = 64
MISSED = 2e-6
BLOCK = 1024
BROADCAST_IDS = 1_000_000
SETS_AT_ONCE = 1000


def shared_values(percent: int) -> int:
    """How many of ``SKETCH`` union-sketch values two documents share that have ``percent`` per cent in common.

    Fewer happens with a chance of ``MISSED`` at most: at 80 per cent they share 51 on average, and 35 are asked for.
    """
    chance, part = 0.0, percent / 100
    for shared in range(SKETCH):
        chance += math.comb(SKETCH, shared) * part ** shared * (1 - part) ** (SKETCH - shared)
        if chance > MISSED:
            break
    else:
        shared = SKETCH
    if not shared:
        raise ValueError(f"documents with {percent} per cent in common may share no sketch value")
    return shared


def _few_rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, at most ``SETS_AT_ONCE`` at a time, as their whole sets take more memory than the texts."""
    for pdf in batches:
        for low in range(0, len(pdf), SETS_AT_ONCE):
            yield pdf.iloc[low:low + SETS_AT_ONCE]


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, set size ``n``, ``digest`` of the whole set and ``sketch``. No words give an empty set."""
    def sketch(batches):
        for pdf in _few_rows(batches):
            sets = [shingle_hashes(t, width) for t in pdf["text"]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "n": [len(s) for s in sets],
                                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                                "sketch": [s[:SKETCH].view(np.int64) for s in sets]}, index=pdf.index)
    return docs.select("doc_id", "text").mapInPandas(sketch, "doc_id long, n long, digest binary, sketch array<long>")


def _lists(reps: DataFrame, percent: int) -> DataFrame:
    """``list``, ``doc_id`` and the list's length: documents that share one of their rarest sketch values."""
    values = reps.select("doc_id", "n", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("_used")).where("_used > 1")
    need = F.least(F.lit(shared_values(percent)), F.ceil(F.col("n") * percent / 100))
    own = Window.partitionBy("doc_id")
    # Values of one document alone come first in the order of rarity, so only the surplus is indexed.
    index = stage(values.join(shared, "value").withColumn("_all", F.count(F.lit(1)).over(own)).withColumn(
        "_place", F.row_number().over(own.orderBy("_used", "value")))
        .where(F.col("_place") <= F.col("_all") - need + 1).select("value", "doc_id"), "sketch-index")
    lists = (index.groupBy("value").agg(F.count(F.lit(1)).alias("length"), F.min("doc_id").alias("_first"),
                                        F.max("doc_id").alias("_last"), F.bit_xor(F.xxhash64("doc_id")).alias("_members"))
             .where("length > 1").groupBy("length", "_first", "_last", "_members").agg(F.min("value").alias("value")))
    return index.join(lists.select("value", "length"), "value")


def _estimate(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of each pair by the union of their sketches, and whether both sketches are whole sets."""
    sketches = [s[:SKETCH] for s in sets]
    whole = np.array([len(s) <= SKETCH for s in sets])
    # A sketch knows all of its set up to its largest value. Pairs are compared up to the smaller one.
    reach = np.array([np.iinfo(np.uint64).max if all_of_it else s[-1] for s, all_of_it in zip(sketches, whole)], np.uint64)
    below = np.stack([np.searchsorted(s, reach, side="right") for s in sketches]).astype(np.float32)
    common, mine = _overlaps(sketches), np.minimum(below, np.diag(below)[:, None])
    return common / np.maximum(mine + mine.T - common, 1), whole[:, None] & whole[None]


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Exact number of values that each pair of sets shares."""
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    some = uses > 1  # a value of one set alone is in no overlap
    place, kept = np.cumsum(some) - 1, some[column]
    row, column, total = row[kept], place[column[kept]], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(some.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        total += held @ held.T
    return total


def list_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join what is connected in one list: each document with the first one of its group."""
    guess, exact = _estimate(sets)
    close = guess >= np.where(exact, percent / 100 - 1e-6, shared_values(percent) / SKETCH - 1e-6)
    np.fill_diagonal(close, False)
    some = np.flatnonzero(close.any(1))
    if not len(some):
        return []
    sets, ids, close = [sets[i] for i in some], ids[some], close[np.ix_(some, some)]
    size = np.array([len(s) for s in sets], float)
    common = _overlaps(sets)
    linked = close & (100 * common >= percent * (size[:, None] + size[None] - common))
    out, todo = [], linked.any(1)
    for root in np.argsort(ids, kind="stable"):
        if todo[root]:
            group = np.zeros(len(ids), bool)
            edge = group.copy()
            group[root] = edge[root] = True
            while edge.any():
                edge = linked[edge].any(0) & ~group
                group |= edge
            todo &= ~group
            out += [(int(i), int(ids[root])) for i in ids[group] if i != ids[root]]
    return out


def _link_lists(percent: int):
    def links(batches):
        cell, rows = None, []

        def done():
            ids = np.array([r[0] for r in rows])
            return list_links(ids, [np.frombuffer(r[1], np.uint64) for r in rows], percent) if len(rows) > 1 else []
        for pdf in batches:
            found = []
            for key in zip(pdf["value"], pdf["a"], pdf["b"], pdf["doc_id"], pdf["set"]):
                if key[:3] != cell:
                    found += done()
                    cell, rows = key[:3], []
                rows.append(key[3:])
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        yield pd.DataFrame(done(), columns=["a", "b"], dtype="int64")
    return links


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, of every node of ``edges`` (``a``, ``b``) but the roots.

    Each turn links every node to the smallest neighbour of its neighbourhood, first on the side of the
    larger neighbours, then of the smaller ones. The number of turns grows with the log of the longest path.
    """
    edges = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                                                F.struct("a", F.col("m").alias("b")))).alias("e"))
        edges = stage(small.select("e.a", "e.b").where("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicate_groups(docs: DataFrame, width: int = 4, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``width``-word shingles have at least ``percent`` per cent of their union
    in common. ``component_id`` is the smallest ``doc_id`` reachable over links, and ``kept`` marks it. A NULL, empty or
    blank text has no shingles and is linked with nothing. A row without an id is kept and linked with nothing.
    A ``percent`` too low for the sketches, under 20, is refused.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    sketches = stage(sketch_documents(docs, width), "sketches")
    usable = sketches.where("n > 0 AND doc_id IS NOT NULL")
    classes = stage(usable.groupBy("digest", "n").agg(F.min("doc_id").alias("rep")), "equal-sets")
    reps = usable.join(classes.select(F.col("rep").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
    lists = stage(_lists(reps, percent), "similar-lists")

    def whole_sets(batches):
        for pdf in _few_rows(batches):
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "set": [shingle_hashes(t, width).tobytes() for t in pdf["text"]]}, index=pdf.index)
    listed = stage(lists.select("doc_id").distinct(), "listed-documents")
    if listed.count() <= BROADCAST_IDS:  # 8 bytes each; more are joined by a shuffle
        listed = F.broadcast(listed)
    sets = stage(docs.select("doc_id", "text").join(listed, "doc_id", "left_semi")
                 .mapInPandas(whole_sets, "doc_id long, set binary"), "whole-sets")
    blocks = F.ceil(F.col("length") / BLOCK).cast("int")
    cells = (lists.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64("doc_id"), "_blocks").cast("int"))
             # A pair of blocks also covers the pairs inside each, so a block meets itself only if it is alone.
             .withColumn("_other", F.explode(F.when(F.col("_blocks") == 1, F.array(F.lit(0))).otherwise(
                 F.array_remove(F.sequence(F.lit(0), F.col("_blocks") - 1), F.col("_own")))))
             .select("value", F.least("_own", "_other").alias("a"), F.greatest("_own", "_other").alias("b"), "doc_id"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (cells.join(sets, "doc_id").repartition(tasks, "value", "a", "b").sortWithinPartitions("value", "a", "b")
             .mapInPandas(_link_lists(percent), "a long, b long"))
    roots = connected_components(links)
    groups = classes.join(roots, F.col("rep") == F.col("node"), "left").select(
        "digest", "n", F.coalesce("root", "rep").alias("component_id"))
    whole = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketches.join(groups, ["digest", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), whole.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _tell_apart(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``_doc`` with a ``_key`` per id and text, and ``_again`` where its id repeats.

    The key is the ``doc_id``. Further texts under the same id get keys of their own, above 2 ** 62.
    """
    rows = docs.select(F.struct("*").alias("_doc"))
    own = F.xxhash64("_doc.text")
    other = F.xxhash64("_doc.doc_id", "_doc.text").bitwiseAND(F.lit(2 ** 62 - 1)).bitwiseOR(F.lit(2 ** 62))
    return rows.join(repeated, F.col("_doc.doc_id") == F.col("_id"), "left").select(
        "_doc", F.when(own != F.col("_first"), other).otherwise(F.col("_doc.doc_id")).alias("_key"), F.isnotnull("_id").alias("_again"))


def remove_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id; all columns stay.

    Different texts under one id are told apart. Of rows that repeat both an id and its text, one stays. Rows without
    an id all stay.
    """
    repeated = stage(docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.xxhash64("text")).alias("_first")).where("_rows > 1").drop("_rows"), "repeated-ids")
    texts = _tell_apart(docs.select("doc_id", "text"), repeated).select(F.col("_key").alias("doc_id"), "_doc.text")
    gone = stage(near_duplicate_groups(texts, width, percent).where("NOT kept").select(F.col("doc_id").alias("_key")), "near-copies")
    kept = _tell_apart(docs, repeated).join(gone, "_key", "left_anti")
    if not repeated.isEmpty():
        kept = kept.where("NOT _again").unionByName(kept.where("_again").dropDuplicates(["_key"]))
    return kept.select("_doc.*")
