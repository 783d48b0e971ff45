"""Remove lines that many sites share, such as licence notes, menus and footers.

Each distinct line gets a HyperLogLog sketch of the sites it stands on; sketches merge
in the aggregation, so a line on every page never gathers its rows in one task. Lines
whose estimate is clearly above the threshold are boilerplate. Lines near it are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillspark.llm.text import stage

MIN_SITES = 5
SKETCH_BITS = 8


def _line_key(line: Column) -> Column:
    """Hash of a line without outer blanks; NULL for a blank line, which is never boilerplate."""
    text = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    return F.when(text != "", F.xxhash64(text))


def shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (``line``) of lines that stand on at least ``min_sites`` distinct sites. A NULL site is one site."""
    lines = docs.select(F.xxhash64(F.coalesce(F.col(site), F.lit("\x00"))).alias("site"),
                        F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _line_key))).alias("line")
                        ).where("line IS NOT NULL")
    spread = stage(lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("s"))
                   .select("line", F.hll_sketch_estimate("s").alias("sites")).where("sites > 1"), "line-spread")
    # Five standard errors of the sketch, and at least one site.
    margin = max(1, round(5 * 1.04 / 2 ** (SKETCH_BITS / 2) * min_sites))
    near = spread.where(F.abs(F.col("sites") - min_sites) <= margin).select("line")
    exact = (lines.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("sites"))
             .where(F.col("sites") >= min_sites).select("line"))
    return spread.where(F.col("sites") > min_sites + margin).select("line").union(exact)


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Each document's text without boilerplate lines: ``doc_id``, ``text``, ``n_lines``, ``n_removed``.

    Lines end with a line feed; those that stay keep their order and their blanks. A NULL text stays NULL
    and has 0 lines. Every copy of a boilerplate line goes, the first one included. Rows with the same
    ``doc_id`` are cleaned alike.
    """
    boilerplate = stage(shared_lines(docs, site, min_sites), "shared-lines")
    own = docs.select("doc_id", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _line_key))).alias("line"))
    hits = own.join(boilerplate, "line", "left_semi").groupBy("doc_id").agg(F.collect_set("line").alias("bad"))
    parts = F.split("text", "\n")
    kept = F.when(F.col("bad").isNull(), parts).otherwise(F.filter(
        parts, lambda x: ~F.coalesce(F.array_contains("bad", _line_key(x)), F.lit(False))))
    return (docs.select("doc_id", "text").join(hits, "doc_id", "left").withColumn("kept", kept)
            .select("doc_id", F.array_join("kept", "\n").alias("text"),
                    F.coalesce(F.size(F.when(F.col("text").isNotNull(), parts)), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size(parts) - F.size("kept"), F.lit(0)).cast("long").alias("n_removed")))
