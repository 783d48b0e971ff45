"""Distributed prefix sums and ranks that do not put a whole key in one task.

A plain ``sum(...).over(Window.partitionBy(key).orderBy(...))`` sends every
row of a key to one task; one best-selling product can hold a large share of
all movements. These helpers split each key into chunks (for example its UTC
days), compute the running value inside each chunk, add the totals of all
earlier chunks, and join the two. The per-chunk totals are one row per
(key, chunk), so the second window is small even for the hottest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillspark.session import new_output_dir


def chunked_running(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[Column],
                    chunk_order: Sequence[Column] | None = None, value: str | None = None,
                    out: str = "running") -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``keys`` in ``order`` (row number if None).

    ``chunk`` must be non-NULL and must never decrease along ``order`` within a
    key; ``chunk_order`` orders the chunks the same way (ascending by default).
    ``order`` must be a total order so that the result is deterministic.
    """
    keys = list(keys)
    chunk_order = list(chunk_order) if chunk_order is not None else [F.col("_chunk").asc()]
    framed = df.withColumn("_chunk", chunk)
    local_w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    frame = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if value is None:
        local = framed.withColumn("_local", F.row_number().over(local_w).cast("long")).withColumn("_local_n", F.lit(1))
        totals = framed.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_chunk_total"),
                                                      F.lit(1).alias("_chunk_n"))
    else:
        # As in SQL, NULL values add nothing; the sum is NULL while every value so far is NULL.
        local = framed.withColumns({"_local": F.sum(value).over(frame), "_local_n": F.count(value).over(frame)})
        totals = framed.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_chunk_total"),
                                                      F.count(value).alias("_chunk_n"))
    before = Window.partitionBy(*keys).orderBy(*chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_chunk").alias("_o_chunk"),
                            F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)).alias("_offset"),
                            F.coalesce(F.sum("_chunk_n").over(before), F.lit(0)).alias("_offset_n"))
    # NULL keys form a group of their own, so match them null-safely.
    cond = [local[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys] + [local["_chunk"] == offsets["_o_chunk"]]
    joined = local.join(offsets, on=cond, how="inner")
    running = F.when(F.col("_offset_n") + F.col("_local_n") > 0,
                     F.col("_offset") + F.coalesce(F.col("_local"), F.lit(0)))
    drop = ["_chunk", "_local", "_local_n", "_offset", "_offset_n", "_o_chunk", *[f"_o_{k}" for k in keys]]
    return joined.withColumn(out, running).drop(*drop)


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``table`` whose ``key`` is equal, NULL where there is none.

    A left join that leaves rows without a key out of the shuffle: they match nothing, and all of them would
    meet in one task. Half of a shop's sales may name no customer. ``rows`` is read twice.
    """
    named = rows.where(F.col(key).isNotNull()).join(table, key, "left")
    return named.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)


def task_count(df: DataFrame, rows_per_task: int) -> int:
    """How many tasks of about ``rows_per_task`` rows ``df`` makes. Counting a stored table reads no column."""
    return max(1, -(-df.count() // rows_per_task))


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that what reads it twice computes it once."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chunked_balance(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[Column], add: str,
                    replace: str) -> DataFrame:
    """Add ``balance_before`` and ``balance_after`` of each row: ``replace`` sets the balance if not NULL, else ``add`` is added.

    Both are one operation, "base plus sum", in which a later base hides the earlier ones. Rows are folded inside each
    chunk and the chunks' results once more over the chunks of a key. ``df`` is read twice; ``chunk`` and ``order`` are
    as for :func:`chunked_running`.
    """
    keys = list(keys)
    within = Window.partitionBy(*keys, "_chunk").orderBy("_order")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    value = F.when(F.col(replace).isNull(), F.coalesce(F.col(add), F.lit(0))).otherwise(0)
    rows = df.withColumns({"_chunk": chunk, "_order": F.struct(*order), "_value": value}).withColumn("_sum", F.sum("_value").over(so_far))
    # A replaced balance counts as a base to which the whole running sum of its chunk is added.
    rows = rows.withColumn("_set", F.col(replace) - F.col("_sum"))
    rows = rows.withColumns({"_base": F.last("_set", ignorenulls=True).over(so_far),
                             "_base_before": F.last("_set", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1))})
    ends = rows.groupBy(*keys, "_chunk").agg(F.max_by(F.struct("_sum", "_base"), "_order").alias("_end")).select(*keys, "_chunk", "_end.*")
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.withColumn("_through", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    starts = starts.withColumn("_base", F.col("_base") - F.col("_through")).select(
        *[F.col(c).alias(f"_of_{c}") for c in (*keys, "_chunk")], (F.coalesce(F.last("_base", ignorenulls=True).over(earlier), F.lit(0)) + F.col("_through")).alias("_start"))
    after = F.coalesce("_base", "_start") + F.col("_sum")
    before = F.coalesce("_base_before", "_start") + F.col("_sum") - F.col("_value")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*keys, "_chunk")]
    return rows.join(starts, same).select(*df.columns, before.alias("balance_before"), after.alias("balance_after"))


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1 for the first row in ``order``, 2 for the next, and so on.

    Rows are range-partitioned and sorted, each row takes its position inside
    its partition, and the row counts of earlier partitions are added. Only
    one row per partition is ever gathered, so the sort stays distributed. The
    sorted rows are written to the shared folder first: computed twice, they could
    be cut at other bounds than those that were counted.
    ``order`` must be a total order (end it with a unique key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pos", F.monotonically_increasing_id()))
    ordered = write_once(ordered, "ranked").withColumn("_part", F.shiftrightunsigned("_pos", 33))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per range partition: the size bound is the partition count.
    ranked = ordered.join(F.broadcast(offsets), "_part")
    local = F.col("_pos") - F.shiftleft(F.col("_part"), 33)
    return ranked.withColumn(out, F.col("_offset") + local + 1).drop("_pos", "_part", "_offset")


def chunked_asof(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[Column], value: str,
                 out: str = "asof", inclusive: bool = True) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row (strictly before if
    not ``inclusive``) per ``keys`` in ``order``.

    Inside a chunk, a window carries the last value forward; across chunks,
    each chunk's last value is carried forward over the (small) table of
    chunk summaries. ``chunk`` must never decrease along ``order``; the
    ``order`` columns are referenced by name in the chunk summary, so pass
    plain ``F.col(...)`` expressions (ascending).
    """
    keys = list(keys)
    framed = df.withColumn("_chunk", chunk).withColumn("_ord", F.struct(*order))
    w = Window.partitionBy(*keys, "_chunk").orderBy("_ord")
    upto = 0 if inclusive else -1
    local = framed.withColumn("_local", F.last(value, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, upto)))
    last_in_chunk = (framed.where(F.col(value).isNotNull()).groupBy(*keys, "_chunk")
                     .agg(F.max_by(value, "_ord").alias("_chunk_last")))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # Chunks without values still need the carry from earlier chunks.
    chunks = framed.select(*keys, "_chunk").distinct()
    all_chunks = chunks.join(
        last_in_chunk.select(*keys, "_chunk", "_chunk_last"),
        on=[chunks[k].eqNullSafe(last_in_chunk[k]) for k in keys] + [chunks["_chunk"] == last_in_chunk["_chunk"]],
        how="left").select(*[chunks[k] for k in keys], chunks["_chunk"], "_chunk_last")
    carry = all_chunks.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_chunk").alias("_o_chunk"),
                              F.last("_chunk_last", ignorenulls=True).over(before).alias("_carry"))
    cond = [local[k].eqNullSafe(carry[f"_o_{k}"]) for k in keys] + [local["_chunk"] == carry["_o_chunk"]]
    joined = local.join(carry, on=cond, how="inner")
    drop = ["_chunk", "_ord", "_local", "_carry", "_o_chunk", *[f"_o_{k}" for k in keys]]
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop(*drop)
