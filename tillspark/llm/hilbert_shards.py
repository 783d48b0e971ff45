"""Cut documents into shards along a Hilbert curve over their metadata.

Language, source and size are each quantised to 32 cells. Documents are sorted by
the place of their cell on a Hilbert curve and the sorted run is cut into shards of
equal row counts. Neighbours on the curve are near in every dimension, so a filter on
any of them finds its documents in few shards and few row groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillspark.llm.text import stage
from tillspark.session import new_output_dir

BITS = 5
PART_ROWS = 16384


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (one column per dimension, values under 2**bits)."""
    x = cells.T.astype(np.int64).copy()
    dims, top = len(x), 1 << (bits - 1)
    step = top
    while step > 1:  # undo the turns of the curve, from the largest cube to the smallest
        low = step - 1
        for d in range(dims):
            inside = (x[d] & step) != 0
            swap = np.where(inside, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(inside, x[0] ^ low, x[0] ^ swap)
            x[d] ^= swap
        step >>= 1
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    fold, step = np.zeros_like(x[0]), top
    while step > 1:
        fold ^= np.where((x[-1] & step) != 0, step - 1, 0)
        step >>= 1
    x ^= fold
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for d in range(dims):
            out = (out << 1) | ((x[d] >> b) & 1)
    return out


def _curve(spark: SparkSession, dims: int) -> DataFrame:
    """Every cell of the grid with its place on the curve: 2 ** (dims * BITS) rows."""
    def places(batches):
        for pdf in batches:
            cell = pdf["id"].to_numpy()
            grid = np.stack([(cell >> (BITS * d)) & ((1 << BITS) - 1) for d in range(dims)], axis=1)
            yield pd.DataFrame({"_cell": cell, "_curve": hilbert_index(grid, BITS)})
    return spark.range(1 << (BITS * dims)).mapInPandas(places, "_cell long, _curve long")


def _value_cells(docs: DataFrame, column: str) -> DataFrame:
    """Cells of a text column's values, in value order, so that cells hold about equally many rows."""
    in_order = Window.orderBy(F.col(column).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.sum("_n").over(in_order), F.lit(0)) / F.sum("_n").over(Window.partitionBy())
    return docs.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(column).alias(f"_{column}"), F.floor(share * (1 << BITS)).alias(f"_{column}_cell"))


def document_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus 16 for the row itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0) to ``docs``.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``, NULLs included. Row counts of shards
    differ by one at most. Order: curve place, then part of a cell, then ``doc_id``; equal rows
    may swap places. Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    size_cell = F.least(F.floor(F.log2(document_size(F.col("text")).cast("double")) * 1.5), F.lit((1 << BITS) - 1))
    langs, sources = stage(_value_cells(docs, "lang"), "lang-cells"), stage(_value_cells(docs, "source"), "source-cells")
    cell = F.col("_lang_cell") + F.shiftleft("_source_cell", BITS) + F.shiftleft(size_cell, 2 * BITS)
    keyed = (docs.join(langs, docs["lang"].eqNullSafe(langs["_lang"]))
             .join(sources, docs["source"].eqNullSafe(sources["_source"]))
             .withColumn("_cell", cell)
             .join(F.broadcast(_curve(spark, 3)), "_cell")  # 32,768 rows, whatever the input
             .drop("_lang", "_source", "_lang_cell", "_source_cell", "_cell"))
    cells = stage(keyed.groupBy("_curve").agg(F.count(F.lit(1)).alias("_n")).select(
        "_curve", F.ceil(F.col("_n") / PART_ROWS).alias("_parts")), "curve-cells")
    split = keyed.join(F.broadcast(cells), "_curve").withColumn(
        "_part", F.pmod(F.xxhash64("doc_id"), F.col("_parts"))).drop("_parts")
    in_order = Window.orderBy("_curve", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage(split.groupBy("_curve", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_curve", "_part", F.coalesce(F.sum("_n").over(in_order), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_rows")), "curve-offsets")
    inside = Window.partitionBy("_curve", "_part").orderBy("doc_id")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (split.repartitionByRange(tasks, "_curve", "_part")
              .withColumn("_row", F.row_number().over(inside) - 1)
              .join(offsets, ["_curve", "_part"]).withColumn("_row", F.col("_row") + F.col("_offset")))
    shard = F.expr(f"_row * {shards} div _rows")
    return (ranked.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_row") - F.expr(f"(shard * _rows + {shards - 1}) div {shards}"))
            .drop("_curve", "_part", "_row", "_offset", "_rows"))


def write_shards(docs: DataFrame, shards: int = 40) -> str:
    """Write ``docs`` in shard folders (``shard=N``), rows in slot order, and return the path."""
    path = new_output_dir(docs.sparkSession, "shards")
    assign_shards(docs, shards).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return path


def shard_contents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Write the shards and list what their files hold: id, size, checksum, shard and slot of each document."""
    spark = docs.sparkSession
    path = write_shards(docs.select("doc_id", "text", "lang", "source"), shards)
    written = spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path)
    return written.select(
        "doc_id", document_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
