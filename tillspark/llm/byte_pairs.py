"""Byte-level byte-pair encoding and decoding with a file of token ranks.

A text is split by a pattern and each part is encoded on its own: neighbouring tokens merge as
long as their bytes together are a token, those of the lowest rank first, the leftmost of equals.
A segment tree over the part's bytes holds the rank of each token with its right neighbour and the
lowest of each range, so a merge costs the logarithm of the part's length. Long runs of letters or
blanks therefore stay cheap. Short parts, which are nearly all, merge side by side in NumPy arrays,
each row one part's tree.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillspark.llm.text import slices_of_text

# How texts are split for the ranks in byte_bpe_50k.tiktoken.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PARTS = 100_000
SHORT = 64
_NONE = 1 << 62
_PLACE = (1 << 32) - 1


def load_ranks(ranks_file: str | None = None) -> dict[bytes, int]:
    """Rank, which is also the id, of each token. ``ranks_file`` defaults to byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_bytes(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one part. Every single byte must have a rank."""
    if part in ranks:
        return [ranks[part]]
    n = len(part)
    leaves = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 2)), list(range(-1, n))

    def pair(i: int) -> int:
        """Rank of the token at ``i`` with its neighbour, then its place, so that the leftmost of equals is lowest."""
        if after[i] >= n:
            return _NONE
        rank = ranks.get(part[i:after[after[i]]])
        return _NONE if rank is None else rank << 32 | i

    tree = [_NONE] * (2 * leaves)
    tree[leaves:leaves + n] = map(pair, range(n))
    for node in range(leaves - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    while tree[1] != _NONE:
        i = tree[1] & _PLACE
        gone, left = after[i], before[i]
        after[i] = after[gone]
        before[after[i]] = i
        for changed, value in ((gone, _NONE), (i, pair(i)), (left, pair(left) if left >= 0 else _NONE)):
            node = leaves + changed
            if changed < 0 or tree[node] == value:
                continue
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, i = [], 0
    while i < n:
        ids.append(ranks[part[i:after[i]]])
        i = after[i]
    return ids


def token_pairs(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The id of each single byte; the sorted pairs of tokens that together are a token, and that token's rank."""
    pairs = sorted((ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                   for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
    return np.array([ranks[bytes([b])] for b in range(256)]), *np.array([(-1, _NONE), *pairs]).T.copy()


def merge_short_parts(parts: list[bytes], pairs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[bytes]:
    """Ids of each part as little-endian unsigned 32-bit integers. Every tree is as wide as the longest part's."""
    single, keys, ranks = pairs
    length = np.array([len(p) for p in parts])
    width = 1 << int(length.max() - 1).bit_length()
    places = np.arange(width + 1)
    inside = places < length[:, None]
    ids = np.full(inside.shape, -1)
    ids[inside] = single[np.frombuffer(b"".join(parts), np.uint8)]
    after, before = np.tile(places + 1, (len(parts), 1)), np.tile(places - 1, (len(parts), 1))

    def pair(row: np.ndarray, i: np.ndarray) -> np.ndarray:
        a, b = ids[row, i], ids[row, np.minimum(after[row, i], width)]
        key = np.where((a < 0) | (b < 0), -1, a << 32 | b)
        at = np.searchsorted(keys, key, "right") - 1
        return np.where((keys[at] == key) & (key >= 0), ranks[at] << 32 | i, _NONE)

    row = np.arange(len(parts))
    tree = np.full((len(parts), 2 * width), _NONE)
    known = np.nonzero(inside[:, 1:])
    tree[known[0], known[1] + width] = pair(*known)
    for low in (width >> k for k in range(1, width.bit_length())):
        tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])
    while len(row := row[tree[row, 1] != _NONE]):
        best = tree[row, 1]
        i = best & _PLACE
        gone = after[row, i]
        ids[row, i], ids[row, gone] = best >> 32, -1
        after[row, i] = after[row, gone]
        before[row, np.minimum(after[row, i], width)] = i
        left = np.where(before[row, i] < 0, i, before[row, i])
        rows, node = np.tile(row, 3), np.concatenate([gone, i, left])
        tree[rows, node + width] = pair(rows, node)
        node += width
        while node[0] > 1:
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
    kept = ids >= 0
    raw, cuts = ids[kept].astype("<u4").tobytes(), np.append(0, np.cumsum(kept.sum(1)) * 4).tolist()
    return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


class Encoder:
    """Encode texts, remembering the ids of up to ``KNOWN_PARTS`` parts."""

    def __init__(self, ranks: dict[bytes, int], pairs: tuple[np.ndarray, np.ndarray, np.ndarray], pattern: str):
        import regex
        self._ranks, self._pairs, self._split = ranks, pairs, regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        short = []
        for part in parts:
            raw = part.encode()
            if len(raw) <= SHORT and raw not in self._ranks:
                short.append((part, raw))
            else:
                self._known[part] = np.array(merge_bytes(raw, self._ranks), "<u4").tobytes()
        short.sort(key=lambda p: len(p[1]))
        for low in range(0, len(short), 2000):
            some = short[low:low + 2000]
            self._known.update(zip([p for p, _ in some], merge_short_parts([raw for _, raw in some], self._pairs)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._split(t) for t in texts]
        if len(self._known) > KNOWN_PARTS:
            self._known.clear()
        self._learn(list(set().union(*split).difference(self._known)))
        return [b"".join(map(self._known.__getitem__, parts)) for parts in split]


def encode(spark: SparkSession, text: Column | str, ranks_file: str | None = None, pattern: str = PATTERN) -> Column:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers in one binary value; none for NULL.

    Names of special tokens are ordinary text.
    """
    ranks = load_ranks(ranks_file)
    shared = spark.sparkContext.broadcast((ranks, token_pairs(ranks)))

    @F.arrow_udf("binary")
    def ids_of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(*shared.value, pattern)
        for batch in texts:
            yield pa.concat_arrays([pa.array(encoder.encode([t or "" for t in part.to_pylist()]), pa.binary())
                                    for part in slices_of_text(batch)])

    return ids_of(text)


def decode(spark: SparkSession, ids: Column | str, ranks_file: str | None = None) -> Column:
    """The bytes that ``ids``, a binary value as :func:`encode` gives, stand for; none for NULL."""
    ranks = spark.sparkContext.broadcast(load_ranks(ranks_file))

    @F.arrow_udf("binary")
    def bytes_of(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: part for part, rank in ranks.value.items()}.__getitem__
        for batch in values:
            yield pa.array([b"".join(map(token, np.frombuffer(v.as_py() or b"", "<u4").tolist())) for v in batch], pa.binary())

    return bytes_of(ids)
