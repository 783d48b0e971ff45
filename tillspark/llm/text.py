"""Words of a text: column expressions for JVM-side plans and vectorised hashes for Arrow batches.

A word is a run of characters other than the ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return). Only A to Z are lower-cased.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillspark.session import new_output_dir

BLANKS = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. Pure ASCII texts take the cheaper ``lower``."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(folded)


def split_words(text: Column, breaks: str = BLANKS) -> Column:
    """The words between runs of ``breaks``, in order; an empty array for NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), breaks), "")


def count_words(text: Column) -> Column:
    """Number of words, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage: the written table survives lost executors, and the
    steps that read it more than once do not compute it again.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(docs: DataFrame, job: str) -> DataFrame:
    """Each row of ``docs`` as ``_doc``, under a number of its own, ``_row``, for documents whose ids are NULL or repeat."""
    return stage(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_doc")), job)


def slices_of_text(texts: pa.Array, size: int = 300_000) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of at most ``size`` bytes, or of one text, so that long texts do not add up."""
    import pyarrow.compute as pc
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    low = 0
    if not len(texts):
        yield texts
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(low, high - low)
        low = high


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 2 ** 64))
_BYTE = np.random.default_rng(20240229).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each lower-cased word, in order.

    The hash of a word is a difference of running sums over the whole text,
    shifted back to the word's start, so no word is cut out as an object.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    blank = _BLANK[raw]
    first = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    last = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * _powers(_STEP, len(raw)), out=sums[1:])
    return mix((sums[last] - sums[first]) * _powers(_BACK, len(raw))[first])


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run, no words is none."""
    words = word_hashes(text or "")
    runs = max(min(len(words), 1), len(words) - width + 1)
    out = np.full(runs, np.uint64(min(len(words), width)))
    for k in range(min(len(words), width)):
        out = mix(out * _STEP + words[k:k + runs])
    return np.unique(out)
