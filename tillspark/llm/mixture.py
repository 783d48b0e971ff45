"""Mix sources to target weights with packed blocks and pseudorandom block order.

Each source's words are laid end to end and cut into blocks of one length. The
mixture is a sequence of block slots, grouped in output shards. How many slots of
a shard belong to which source is drawn from a multinomial whose source totals
are fixed by the targets. A source's slots run through its block numbers in
pseudorandom order, again and again, so no block is taken once more before every
other block of its source was taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillspark.llm.text import count_words, number_rows, stage

BLOCK_WORDS = 256
SHARD_SLOTS = 8192
MAX_REPEATS = 3
CHUNK_ROWS = 16384


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = MAX_REPEATS) -> DataFrame:
    """Words wanted of each source: ``source_no``, ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in code
    point order, NULL last, take the weights in turn and share all words by weight;
    a target stops at ``repeats`` times its source's size and the rest is shared again
    among the others. One narrow row per source passes through one task.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_limit = Window.orderBy("_limit", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(by_limit), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(by_limit), F.lit(0.0))))
    return (sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
            .withColumn("_weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int")))
            .withColumn("_most", F.col("source_size") * F.lit(float(repeats)))
            .withColumn("_limit", F.col("_most") / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_level", F.min(F.when(F.col("_limit") > F.col("_level"), F.struct("_limit", "_level")))
                        .over(everything)["_level"])
            .select("source_no", "source", "source_size",
                    F.coalesce(F.least("_most", F.col("_level") * F.col("_weight")), F.lit(0.0)).alias("target")))


def permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    """The place of ``index`` in a keyed pseudorandom order of 0 to ``size`` - 1.

    A four-round Feistel network permutes the next larger power of four; values
    outside the range go through it again until they fall inside.
    """
    x, n, k = (s.to_numpy(np.uint64) for s in (index, size, key))
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(n, 2).astype(float))) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    todo = np.ones(len(x), bool)
    while todo.any():
        left, right, m, h = x[todo] >> half[todo], x[todo] & mask[todo], mask[todo], half[todo]
        for turn in range(4):
            f = (right + k[todo] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (((f ^ (f >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)) & m)
        x[todo] = (left << h) | right
        todo = x >= n
    return pd.Series(x.astype(np.int64))


def _draw_shards(seed: int, slots_per_shard: int):
    def draw(batches):
        for pdf in batches:
            for no, slots, every in zip(pdf["source_no"], pdf["slots"], pdf["all_slots"]):
                shards = max(1, -(-int(every) // slots_per_shard))
                rng, left, first = np.random.default_rng([seed, int(no)]), int(slots), 0
                for low in range(0, shards, 100_000):  # a part of the shards at a time bounds the memory
                    here = min(100_000, shards - low)
                    part = rng.binomial(left, here / (shards - low))
                    counts = rng.multinomial(part, np.full(here, 1 / here))
                    starts = first + np.cumsum(counts) - counts
                    some = counts > 0
                    yield pd.DataFrame({"shard": np.flatnonzero(some) + low, "source_no": int(no),
                                        "first_slot": starts[some], "n_slots": counts[some]})
                    left, first = left - part, first + part
    return draw


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, slots_per_shard: int = SHARD_SLOTS,
                seed: int = 0, order: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Plan the mixture of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns the documents (``doc_id``, ``size``, ``source_size``, ``target``) and what the
    mixture takes of them (``doc_id``, ``turn``, ``shard``, ``from_word``, ``n_words``), one row per
    piece of a taken block; ``turn`` counts how often the source was gone through before.
    Documents without words are in no block and are never taken. A NULL source is a
    source of its own. Rows are told apart by ``doc_id``. ``order``, a 64-bit hash of it by default,
    places the documents within their source.
    """
    spark = docs.sparkSession
    sized = stage(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                              (F.xxhash64("doc_id") if order is None else order).alias("_hash")), "mix-sizes")
    targets = stage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    count = F.ceil(F.col("source_size") / block_words)
    length = F.ceil(F.col("source_size") / F.greatest(count, F.lit(1)))
    plan = (targets.withColumn("block", F.greatest(length, F.lit(1)).cast("long"))
            .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block")))
            .withColumn("slots", F.least(F.ceil(F.col("target") / F.col("block")), F.col("blocks") * MAX_REPEATS)))

    # Place of each document in its source's words. The order is by hash, and the leading bits
    # of the hash cut a source into chunks, so that no task holds a whole source.
    rows = max(1, sized.count())
    bits = max(0, (rows // CHUNK_ROWS).bit_length())
    placed = (sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop("source")
              .withColumn("_chunk", F.shiftrightunsigned("_hash", 64 - bits) if bits else F.lit(0).cast("long")))
    inside = Window.partitionBy("source_no", "_chunk").orderBy("_hash", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    before = Window.partitionBy("source_no").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("source_no", "_chunk").agg(F.sum("size").alias("_words"))
               .select("source_no", "_chunk", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_offset")))
    first = F.col("_offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    pieces = (placed.where("size > 0").join(offsets, ["source_no", "_chunk"]).withColumn("_first", first)
              .select("doc_id", "source_no", "size", "_first", "block",
                      F.explode(F.expr("sequence(_first div block, (_first + size - 1) div block)")).alias("block_no")))

    schema = "shard long, source_no int, first_slot long, n_slots long"
    total = plan.withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
    draws = total.where("slots > 0").select("source_no", "slots", "all_slots").mapInPandas(
        _draw_shards(seed, slots_per_shard), schema)
    place = F.pandas_udf(permuted, "long")
    slots = (draws.repartition(spark.sparkContext.defaultParallelism)
             .select("shard", "source_no", F.explode(F.expr("sequence(first_slot, first_slot + n_slots - 1)")).alias("slot"))
             .join(plan.select("source_no", "blocks", "block", "target", "slots"), "source_no")
             .withColumn("turn", F.expr("slot div blocks"))
             .withColumn("block_no", place(F.expr("slot % blocks"), "blocks", F.expr(f"source_no + {int(seed)}L * 1000003")))
             # The last slot takes only as many words as the target still lacks.
             .withColumn("words", F.when(F.col("slot") < F.col("slots") - 1, F.col("block"))
                         .otherwise(F.round(F.col("target") - F.col("slot") * F.col("block")).cast("long")))
             .select("shard", "source_no", "turn", "block_no", "words"))
    begin = F.greatest("_first", F.col("block_no") * F.col("block"))
    end = F.least(F.col("_first") + F.col("size"), F.col("block_no") * F.col("block") + F.col("words"))
    taken = (pieces.join(slots, ["source_no", "block_no"])
             .select("doc_id", "turn", "shard", (begin - F.col("_first")).alias("from_word"), (end - begin).alias("n_words"))
             .where("n_words > 0"))
    return placed.select("doc_id", "size", "source_size", "target"), taken


def taken_words(docs: DataFrame, **settings) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mixture takes of it."""
    sizes, taken = mix_sources(docs, **settings)
    sums = taken.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return sizes.join(sums, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def _with_blanks(text: Column) -> Column:
    """The words of ``text``, each with the blanks before it. A line break is put before the first."""
    ended = F.rtrim(text, F.lit(" \t\n\v\f\r"))
    return F.regexp_extract_all(F.concat(F.lit("\n"), ended), F.lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"), F.lit(0))


def _cut(words: Column, begin: Column, end: Column) -> Column:
    """The text of some of ``_with_blanks``. If it starts with the first word of a line, it keeps the line's indentation."""
    text = F.array_join(F.slice(words, (begin + 1).cast("int"), (end - begin).cast("int")), "")
    return F.regexp_replace(text, r"\A(?:[\x20\x09-\x0D]*[\x0A-\x0D]|[\x20\x09]+)", "")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixture as documents with the columns of ``docs``.

    Fully taken documents keep their text as it is, in one row per turn through their source. Of others, each
    run of words that the mixture takes in one turn is a row of its own, cut out with its line breaks and
    indentation, so no row joins passages that are apart in the document. ``n_chars``, where there is one,
    follows the new text. Rows with NULL or repeated ids are documents of their own. Where ids are
    unique, the mixture takes the words that :func:`taken_words` counts.
    """
    rows = number_rows(docs, "numbered-documents")
    texts = rows.select(F.col("_row").alias("doc_id"), F.col("_doc.text").alias("text"), F.col("_doc.source").alias("source"),
                        F.when(F.col("_doc.doc_id").isNull(), F.xxhash64("_row")).otherwise(F.xxhash64("_doc.doc_id")).alias("_place"))
    _, taken = mix_sources(texts, order=F.col("_place"), **settings)
    parts = taken.groupBy("doc_id", "turn").agg(
        F.collect_list("from_word").alias("_begins"), F.collect_list(F.col("from_word") + F.col("n_words")).alias("_ends"),
        F.sum("n_words").alias("_taken"))
    # The text runs on where one part ends and another begins.
    runs = parts.select("doc_id", "_taken", F.sort_array(F.array_except("_begins", "_ends")).alias("_begins"),
                        F.sort_array(F.array_except("_ends", "_begins")).alias("_ends"))
    new = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    others = F.struct(*[F.col(f"d._doc.`{c}`") for c in docs.columns if c not in new])
    joined = rows.alias("d").join(runs.alias("r"), F.col("d._row") == F.col("r.doc_id")).select(
        others.alias("_doc"), F.col("d._doc.text").alias("_whole"), "_begins", "_ends", "_taken",
        _with_blanks(F.col("d._doc.text")).alias("_words"))
    texts = F.when(F.size("_words") == F.col("_taken"), F.array("_whole")).otherwise(
        F.zip_with("_begins", "_ends", lambda begin, end: _cut(F.col("_words"), begin, end)))
    # The outer form keeps the planner from computing the texts once more to filter empty arrays.
    mixed = joined.select("_doc", texts.alias("_texts")).select("_doc", F.explode_outer("_texts").alias("_text"))
    return mixed.select(*[(new[c] if c in new else F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns])
