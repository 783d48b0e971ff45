"""Backup, read-back and restore of the stored tables.

A backup is a folder with one JSON Lines folder per table, so each table is
written and read in parallel. NULL fields are written explicitly. Restoring
merges a folder of backups into the current tables: an incoming row replaces
every current row that shares its primary key or its unique name, and among
incoming rows the later one wins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillspark.functions.distributed import task_count, write_once
from tillspark.session import is_missing_path
from tillspark.sources.tables import PRIMARY_KEYS, SCHEMAS, STORED_TABLES, UNIQUE_NAMES, broadcast_if_small

# Column names never written to a backup.
SECRET_COLUMNS = ("password", "password_hash", "secret", "token")
CORRUPT = "_corrupt_record"
# A gzipped file is read by one task, so a backup is cut into files of at most this many rows.
ROWS_PER_FILE = 1_000_000
# Keys or row hashes that a task holds in memory to find those that are there more than once.
KEYS_PER_TASK = 500_000
# Timestamps keep microseconds and their UTC offset in a backup.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _without_secrets(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.lower() in SECRET_COLUMNS])


def write_backup(tables: Mapping[str, DataFrame], path: str) -> None:
    """Write each table as gzipped JSON Lines under ``path/<table>``, NULLs as explicit nulls."""
    for name, df in tables.items():
        (_without_secrets(df).write.mode("errorifexists")
         .option("compression", "gzip").option("maxRecordsPerFile", ROWS_PER_FILE)
         .option("ignoreNullFields", "false").option("timestampFormat", TIMESTAMP_FORMAT).json(f"{path.rstrip('/')}/{name}"))


def backup_summary(spark: SparkSession, path: str, names=STORED_TABLES) -> DataFrame:
    """Rows and columns actually written per table, read back from the files.

    ``column_count`` is the fewest keys found on any written line, so a
    dropped NULL field or column would show; an empty table reports its
    schema's width.
    """
    parts = []
    for name in names:
        lines = spark.read.text(f"{path.rstrip('/')}/{name}")
        keys = F.size(F.json_object_keys("value"))
        part = lines.agg(F.count(F.lit(1)).alias("row_count"), F.min(keys).alias("_min_keys")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.coalesce(F.col("_min_keys"), F.lit(len(SCHEMAS[name].fields))).cast("long").alias("column_count"))
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])


def read_backup(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """One table from every backup under ``folder`` (``folder/<backup>/<table>``).

    Rows are tagged with ``_source_file`` and an ``_order`` that follows the
    file name and the position in the file, so later rows can win. A backup
    without the table contributes nothing. Returns (rows, rejects): a line
    that does not fit the schema is a reject.
    """
    schema = SCHEMAS[name]
    try:
        raw = (spark.read.schema(_with_corrupt(schema)).option("mode", "PERMISSIVE")
               .option("timestampFormat", TIMESTAMP_FORMAT)
               .option("columnNameOfCorruptRecord", CORRUPT).json(f"{folder.rstrip('/')}/*/{name}"))
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        empty = spark.createDataFrame([], schema)
        return (empty.withColumn("_source_file", F.lit(None).cast("string"))
                .withColumn("_order", F.lit(None).cast("struct<f:string,b:long,r:long>")),
                spark.createDataFrame([], T.StructType([T.StructField("_source_file", T.StringType()),
                                                        schema[PRIMARY_KEYS[name]],
                                                        T.StructField(CORRUPT, T.StringType())])))
    tagged = raw.select("*", F.col("_metadata.file_path").alias("_source_file"),
                        F.input_file_block_start().alias("_block"), F.monotonically_increasing_id().alias("_row"))
    tagged = tagged.withColumn("_order", F.struct(F.col("_source_file").alias("f"), F.col("_block").alias("b"),
                                                  F.col("_row").alias("r")))
    # Spark refuses a query on raw JSON that reads only the corrupt-record
    # column, so the rejects keep the primary key column too.
    key = PRIMARY_KEYS[name]
    rejects = tagged.where(F.col(CORRUPT).isNotNull()).select("_source_file", key, CORRUPT)
    rows = tagged.where(F.col(CORRUPT).isNull()).select(*schema.names, "_source_file", "_order")
    return rows, rejects


def read_backup_object(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table from backups written as a single JSON object of table name to row array.

    Such a file cannot be split, so this scales with the number of files, not
    their size. A file without the table contributes nothing.
    """
    schema = T.StructType([T.StructField(name, T.ArrayType(SCHEMAS[name]), True)])
    raw = (spark.read.schema(schema).option("multiLine", "true").option("timestampFormat", TIMESTAMP_FORMAT)
           .json(path))
    tagged = raw.select(F.col("_metadata.file_path").alias("_source_file"),
                        F.posexplode(name).alias("_pos", "_row"))
    return tagged.select("_row.*", "_source_file",
                         F.struct(F.col("_source_file").alias("f"), F.lit(0).cast("long").alias("b"),
                                  F.col("_pos").cast("long").alias("r")).alias("_order"))


def restore_table(current: DataFrame, incoming: DataFrame, name: str, mode: str = "merge") -> DataFrame:
    """Merge ``incoming`` (with ``_order``) into ``current``; ``replace`` drops current rows first.

    An incoming row is kept only if no later incoming row shares its primary
    key or unique name; a current row is kept only if no incoming row shares
    either. NULL keys never match. Products match on id only.
    """
    keys = [PRIMARY_KEYS[name]] + ([UNIQUE_NAMES[name]] if name in UNIQUE_NAMES else [])
    cols = SCHEMAS[name].names
    kept, taken = incoming, {}
    for key in keys:
        # Keys alone are narrow, so they are read from the backup once and dealt out by their number.
        found = write_once(incoming.where(F.col(key).isNotNull()).select(key), "incoming-keys")
        taken[key] = found.repartition(task_count(found, KEYS_PER_TASK), key)
        repeated = write_once(taken[key].groupBy(key).count().where("count > 1").select(key), "repeated-keys")
        if repeated.isEmpty():
            continue
        # Positions hold a file name, so only those of keys that came more than once are compared. The aggregate
        # combines on the map side, so a key repeated many times is never gathered into one task.
        latest = write_once(incoming.join(broadcast_if_small(repeated), key, "left_semi").groupBy(key)
                            .agg(F.max("_order").alias("_latest")), "latest-positions")
        kept = (kept.join(broadcast_if_small(latest), key, "left")
                .where(F.col("_latest").isNull() | (F.col("_order") == F.col("_latest"))).drop("_latest"))
    kept = kept.select(*cols)
    if mode == "replace":
        return kept
    survivors = current.select(*cols)
    for key in keys:
        survivors = survivors.join(taken[key], key, "left_anti")
    return survivors.unionByName(kept).select(*cols)


def _row_hash(df: DataFrame, cols) -> DataFrame:
    # NaN is hashed as one value, and -0.0 as 0.0, so equal values hash alike.
    fields = []
    for f in df.schema.fields:
        if f.name not in cols:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        fields.append(c)
    return df.select(F.xxhash64(*fields).alias("_h"))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` with no identical row in ``before`` (NULL equals NULL, NaN equals NaN).

    Rows are compared by a 64-bit hash of all columns, as multisets, so only
    eight bytes per row are shuffled instead of whole rows. Most hashes come
    once in a table, so they are dealt out by their number before they are counted.
    """
    cols = before.columns
    tasks = task_count(after, KEYS_PER_TASK)
    return _row_hash(after, cols).repartition(tasks, "_h").exceptAll(_row_hash(before, cols).repartition(tasks, "_h"))
