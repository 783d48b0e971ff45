"""Token ids in compressed files that give single documents fast.

A file set is a Parquet folder with one row per block of consecutive documents. A block's
``data`` is binary:

    4 bytes   TIDB
    8 bytes   first half of the SHA-256 of the dictionary
    4 bytes   number of documents n
    n + 1 times 4 bytes   offsets of the frames, counted from the end of this index
    n times 4 bytes       token counts
    frames    one Zstandard frame per document: its ids as little-endian unsigned 32-bit integers

All integers are little-endian. Each document is compressed on its own with the shared
dictionary, so reading one takes its frame alone. ``dictionary`` beside the blocks holds the
dictionary, ``starts`` the number of tokens before the first block of each writing task.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import struct
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillspark.llm.text import slices_of_text
from tillspark.session import new_output_dir

MAGIC = b"TIDB"
END_ID = 0
DICTIONARY_BYTES = 65_536
DICTIONARY_TEXTS = 2_000
SAMPLE_CHARS = 4_000
BLOCK_TOKENS = 500_000
TEXT_BYTES = 16_000_000
PARTS_AT_ONCE = 100
LEVEL = 3
_LOOSE = re.compile(r" (?:\s|\Z)")
# Letters up to a sign that ends a word in every byte-level tokenizer; an apostrophe may belong to the word.
_WORD = r"(?s)^(?P<word>[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+)(?P<rest>[\x00-&(-@\[-`{-\x7F].*)$"


class IdRuns:
    """Runs of token ids, one after another in ``ids``."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths, self.starts = ids, lengths, np.cumsum(lengths) - lengths

    def join(self, which: np.ndarray) -> np.ndarray:
        """The ids of the runs ``which``, in that order."""
        lengths = self.lengths[which]
        return self.ids[np.repeat(self.starts[which] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]


class TextEncoder:
    """Encode texts with a byte-level tokenizer file, each distinct piece between spaces once.

    Such tokenizers never merge across a space that a non-blank character follows, so the ids
    of a text are those of its pieces in a row. A word and the punctuation behind it are encoded apart as well.
    The name of a special token in a text gives that token, as the library has it.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[i for piece, i in vocabulary.items() if piece.startswith("Ġ")]] = True

    def _encode(self, texts: list[str]) -> IdRuns:
        ids = [np.array(e.ids, "<u4") for low in range(0, len(texts), 200)
               for e in self._tokenizer.encode_batch_fast(texts[low:low + 200], add_special_tokens=False)]
        return IdRuns(np.concatenate([np.empty(0, "<u4"), *ids]), np.array([len(x) for x in ids], np.int64))

    def _encode_parts(self, parts: list[str]) -> IdRuns:
        """Ids of each part with a space before it. Many are encoded as one text."""
        ids = self._encode([" " + " ".join(parts[i:i + PARTS_AT_ONCE]) for i in range(0, len(parts), PARTS_AT_ONCE)]).ids
        starts = np.flatnonzero(self._opens[ids])
        if len(starts) != len(parts):
            raise ValueError("this tokenizer does not start a piece at each space")
        return IdRuns(ids, np.diff(np.append(starts, len(ids))))

    def _encode_pieces(self, pieces: pa.Array) -> IdRuns:
        """Ids of each piece with a space before it."""
        cut = pc.extract_regex(pieces, _WORD)
        words = pc.coalesce(pc.struct_field(cut, "word"), pieces)
        # What follows a word is encoded behind the letter a, whose ids are then left out.
        rests = pc.binary_join_element_wise("a", pc.coalesce(pc.struct_field(cut, "rest"), ""), "")
        parts = pa.concat_arrays([pa.array(["a"], pieces.type), words, rests]).dictionary_encode()
        runs, which = self._encode_parts(parts.dictionary.to_pylist()), parts.indices.to_numpy()
        n, letter = len(runs.lengths), runs.lengths[0]
        both = IdRuns(runs.ids, np.append(runs.lengths, runs.lengths - letter))
        both.starts = np.append(runs.starts, runs.starts + letter)
        pairs = np.stack([which[1:len(pieces) + 1], which[len(pieces) + 1:] + n], 1)
        return IdRuns(both.join(pairs.ravel()), both.lengths[pairs].sum(1))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        # A run of blanks and the name of a special token must stay whole, so such texts are encoded as they are.
        odd = [bool(_LOOSE.search(t)) or any(name in t for name in self._special) for t in texts]
        split = pc.split_pattern(pa.array(["" if whole else t for t, whole in zip(texts, odd)], pa.string()), " ")
        ends, pieces = split.offsets.to_numpy(), split.flatten()
        later = np.ones(len(pieces), bool)
        later[ends[:-1]] = False  # the first piece has no space before it
        first = self._encode([t if whole else p for t, whole, p in zip(texts, odd, pieces.filter(pa.array(~later)).to_pylist())])
        distinct = pieces.filter(pa.array(later)).dictionary_encode()
        known = self._encode_pieces(distinct.dictionary)
        runs = IdRuns(np.concatenate([first.ids, known.ids]), np.append(first.lengths, known.lengths))
        which = np.empty(len(pieces), np.int64)
        which[~later], which[later] = np.arange(len(texts)), distinct.indices.to_numpy() + len(texts)
        return [runs.join(which[a:b]).tobytes() for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=1)
def _shared_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks of a worker process, so that the tokenizer file is parsed once."""
    return TextEncoder(tokenizer_json)


def _pack(ids: list[bytes], compress, dictionary_hash: bytes) -> bytes:
    frames = [compress(x) for x in ids]
    offsets = np.cumsum([0, *map(len, frames)]).astype("<u4").tobytes()
    counts = np.array([len(x) // 4 for x in ids], "<u4").tobytes()
    return b"".join([MAGIC, dictionary_hash, struct.pack("<I", len(ids)), offsets, counts, *frames])


def unpack(data: bytes, dictionary: bytes, which: int | None = None) -> list[bytes]:
    """The ids of a block's documents, or of document ``which`` alone, as little-endian 32-bit integers."""
    import zstandard
    if data[:4] != MAGIC or data[4:12] != hashlib.sha256(dictionary).digest()[:8]:
        raise ValueError("not a block of this dictionary")
    n, = struct.unpack_from("<I", data, 12)
    offsets, counts = np.frombuffer(data, "<u4", n + 1, 16), np.frombuffer(data, "<u4", n, 20 + 4 * n)
    base = 20 + 8 * n
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    return [reader.decompress(data[base + offsets[i]:base + offsets[i + 1]], max_output_size=int(counts[i]) * 4)
            for i in (range(n) if which is None else [which])]


def train_dictionary(docs: DataFrame, tokenizer_json: str) -> bytes:
    """A Zstandard dictionary from the id arrays of ``DICTIONARY_TEXTS`` texts chosen by a hash of their id.

    Each gives its first ``SAMPLE_CHARS`` characters. Too few texts give an empty dictionary.
    """
    import zstandard
    hashed = docs.where("text != ''").withColumn("_h", F.xxhash64("doc_id"))
    # The hashes alone decide first, so that tasks send no texts that are not used.
    last = hashed.select("_h").orderBy("_h").limit(DICTIONARY_TEXTS).agg(F.max("_h")).first()[0]
    sample = hashed.where(F.col("_h") <= F.lit(last)).select(F.substring("text", 1, SAMPLE_CHARS).alias("t")).limit(
        DICTIONARY_TEXTS).collect()
    ids = TextEncoder(tokenizer_json).encode([r["t"] for r in sample]) if sample else []
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes() if len(ids) >= 50 else b""
    except zstandard.ZstdError:  # the samples have too little in common
        return b""


def write_token_files(docs: DataFrame, tokenizer_file: str | None = None) -> str:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the file set in ascending ``doc_id`` order.

    NULL is an empty text. Each document ends with id 0. Documents with a NULL id come first, those with equal ids
    next to each other. Returns the path.
    """
    import zstandard
    spark = docs.sparkSession
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    dictionary = train_dictionary(docs, tokenizer.value)
    path = new_output_dir(spark, "token-files")
    spark.createDataFrame([(bytearray(dictionary),)], "data binary").coalesce(1).write.parquet(f"{path}/dictionary")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(
        tasks, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())

    def encode(batches):
        encoder = _shared_encoder(tokenizer.value)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared).compress
        name, end = hashlib.sha256(dictionary).digest()[:8], struct.pack("<I", END_ID)
        held: list[tuple] = []
        tokens = before = 0

        def block() -> pd.DataFrame:
            keys = [k for k, _ in held]
            return pd.DataFrame({"first_id": pd.array([keys[0]], "Int64"), "last_id": pd.array([keys[-1]], "Int64"),
                                 "doc_ids": [keys], "n_tokens": [tokens], "before": [before],
                                 "data": [_pack([x for _, x in held], compress, name)]})
        for pdf in batches:
            keys = [None if pd.isna(k) else int(k) for k in pdf["doc_id"]]
            rest = iter(keys)
            for texts in slices_of_text(pa.array(pdf["text"], pa.large_string()), TEXT_BYTES):
                for ids in encoder.encode(texts.to_pylist()):
                    key = next(rest)
                    held.append((key, ids + end))
                    tokens += len(ids) // 4 + 1
                    if tokens >= BLOCK_TOKENS:
                        yield block()
                        held, tokens, before = [], 0, before + tokens
        if held:
            yield block()

    blocks = ordered.mapInPandas(encode, "first_id long, last_id long, doc_ids array<long>, n_tokens long, before long, data binary")
    blocks.withColumn("task", F.spark_partition_id()).write.parquet(f"{path}/blocks")
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{path}/blocks").groupBy("task").agg(F.sum("n_tokens").alias("n"))
     .select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")).write.parquet(f"{path}/starts"))
    return path


def _dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first()["data"])


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """Token ids of one document, or None. Reads the blocks whose id range holds it and unpacks its frame alone."""
    blocks = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    row = blocks.where(F.array_contains("doc_ids", doc_id)).select("doc_ids", "data").first()
    if row is None:
        return None
    data = unpack(bytes(row["data"]), _dictionary(spark, path), row["doc_ids"].index(doc_id))[0]
    return np.frombuffer(data, "<u4").tolist()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold: ``doc_id``, ``start`` (tokens before it), ``n_tokens``, ``ids_crc32`` of each document."""
    dictionary = _dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks").select("task", "before", "doc_ids", "data")
    starts = spark.read.parquet(f"{path}/starts")  # one row for each task that wrote

    def read(batches):
        for pdf in batches:
            for start, keys, data in zip(pdf["start"], pdf["doc_ids"], pdf["data"]):
                ids = unpack(data, dictionary)
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(k) else int(k) for k in keys], "Int64"),
                                    "start": int(start) + np.cumsum(counts) - counts, "n_tokens": counts,
                                    "ids_crc32": np.array([zlib.crc32(x) for x in ids], np.int64)})

    return blocks.join(F.broadcast(starts), "task").select(
        (F.col("start") + F.col("before")).alias("start"), "doc_ids", "data").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
