"""Find and remove passages of benchmark items in training documents, in JVM-side plans only.

Benchmark texts are cut into windows of consecutive words. Their hashes form a
broadcast set that is looked up for every window of every document. A hit on the hash
of a window's beginning is confirmed by that of its end, so unrelated windows would have to
agree in 128 bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillspark.llm.text import ascii_lower, number_rows, split_words, stage

WINDOW_WORDS = 10
BROADCAST_WINDOWS = 1_000_000
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and any non-ASCII characters; none for NULL."""
    return split_words(ascii_lower(text), BREAKS)


def _with_later(offset: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of each value in the array ``_runs`` with the one ``offset`` places after it."""
    count = F.greatest(F.size("_runs") - offset, F.lit(0))
    return F.zip_with(F.slice("_runs", 1, count), F.slice("_runs", offset + 1, count), combine)


def _windows(rows: DataFrame, key: str, length: int) -> DataFrame:
    """Each run of ``length`` of a row's ``words``: the row's ``key``, first position from 0, length and two hashes.

    Hashes of runs are made from those of runs half as long. A window's two hashes are those of its
    beginning and its end, which together cover it. A row with fewer words gives one row of NULLs.
    """
    runs, size = rows.select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("_runs")), 1
    while 2 * size < length:
        runs, size = runs.withColumn("_runs", _with_later(size, lambda a, b: F.xxhash64(a, b))), 2 * size
    both = _with_later(length - size, lambda a, b: F.struct(a.alias("key"), b.alias("proof")))
    # The outer form keeps the planner from computing the array once more to filter empty ones.
    return (runs.withColumn("_runs", both).select(key, F.posexplode_outer("_runs").alias("pos", "w"))
            .select(key, "pos", F.lit(length).alias("len"), "w.key", "w.proof"))


def item_windows(benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Windows of all items (``item_id``, ``len``, ``key``, ``proof``). A shorter item is one window; one without words has none."""
    words = stage(benchmark.select("item_id", plain_words(F.col("text")).alias("words")), "benchmark-words")
    runs = _windows(words, "item_id", length)
    for short in range(1, length):
        runs = runs.union(_windows(words.where(F.size("words") == short), "item_id", short))
    return runs.where("key IS NOT NULL").select("item_id", "len", "key", "proof").distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Per document, how many of its words lie in passages of ``benchmark`` items, and of which.

    Reads ``doc_id`` and ``text``; ``item_id`` and ``text`` of the benchmark. NULL and empty texts have no
    words and no hits. Repeated items all count. Rows with the same ``doc_id`` get the hits of all of them.
    """
    windows = stage(item_windows(benchmark, length), "benchmark-windows")
    known = windows.select("len", "key", "proof").distinct()
    lengths = [r["len"] for r in windows.select("len").distinct().collect()]  # at most ``length`` rows
    if windows.count() <= BROADCAST_WINDOWS:  # 20 bytes each; a larger set is joined by a shuffle
        known = F.broadcast(known)
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    counts = words.select("doc_id", F.size("words").cast("long").alias("n_words"))
    # One pass per window length in the benchmark: the full one and those of items too short for it.
    runs = [_windows(words, "doc_id", n) for n in lengths or [length]]
    every = runs[0]
    for more in runs[1:]:
        every = every.union(more)
    hits = stage(every.join(known, ["len", "key", "proof"]), "benchmark-hits")

    # Words inside overlapping windows count once: each window adds what lies beyond all earlier ones.
    earlier = Window.partitionBy("doc_id").orderBy("pos", "len").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("pos") + F.col("len")
    reached = F.coalesce(F.max(end).over(earlier), F.lit(0))
    covered = (hits.select("doc_id", "pos", "len", F.greatest(F.lit(0), end - F.greatest(F.col("pos"), reached)).alias("new"))
               .groupBy("doc_id").agg(F.sum("new").alias("n_hit")))
    items = (hits.select("doc_id", "len", "key", "proof").distinct().join(windows, ["len", "key", "proof"])
             .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    found = covered.join(items, "doc_id")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return (counts.join(found, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(listed).cast("long").alias("n_items"),
                    F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the rows that hold a passage of a benchmark item, whatever their ids; all columns stay."""
    rows = number_rows(docs, "numbered-documents")
    texts = rows.select(F.col("_row").alias("doc_id"), F.col("_doc.text").alias("text"))
    bad = find_passages(texts, benchmark, length).where("contaminated").select(F.col("doc_id").alias("_row"))
    return rows.join(bad, "_row", "left_anti").select("_doc.*")
