"""Align the tokens that two tokenizers make of the same texts.

Tokens of a text cover its bytes, so each tokenizer gives a matrix of tokens by bytes. The
product of one with the other's transpose holds the pairs of tokens that share bytes, the links.
Where tokens of both end together, the text falls into groups; the product of the matrices of
tokens by groups holds the pairs within a group. Both are sparse and multiplied row by row.

Neither tokenizer merges across a space or line break that follows another character. A text is
therefore cut there and each distinct piece is encoded and aligned once per task. What the pieces
have are rows of sparse matrices too, and a text takes the rows of its pieces.

``A`` is a byte-level tokenizer of the tokenizers library, ``B`` a SentencePiece model, which
adds a space before the text. ``A`` reads the text with that space too.
"""

from __future__ import annotations

import os
import re
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillspark.llm.text import slices_of_text, stage

PIECES = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*\Z)?|\s+")
SPACE = "▁"
KNOWN_PIECES = 200_000
JOINED_PIECES = 300
FREQUENT_PAIRS = 100_000

Matrix = tuple[np.ndarray, np.ndarray]  # compressed rows: where each row's cells start, and the cells' columns


def row_sizes(left: Matrix, right: Matrix) -> np.ndarray:
    """Number of cells of ``right`` that each cell of ``left`` brings into the product."""
    return np.diff(right[0])[left[1]]


def take_rows(matrix: Matrix, rows: np.ndarray) -> Matrix:
    """The matrix of these rows, which may repeat."""
    size = np.diff(matrix[0])[rows]
    ends = np.append(0, np.cumsum(size))
    return ends, matrix[1][np.repeat(matrix[0][rows] - ends[:-1], size) + np.arange(ends[-1])]


def add_rows(matrices: list[Matrix]) -> Matrix:
    """The rows of all ``matrices``, one after the other."""
    sizes = [np.diff(ends) for ends, _ in matrices]
    return np.append(0, np.cumsum(np.concatenate(sizes))), np.concatenate([columns for _, columns in matrices])


def row_products(left: Matrix, right: Matrix) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of each non-zero cell of the product, built row by row.

    Cells are ones. Rows of ``right`` must come in an order in which equal columns of a product row are neighbours.
    """
    size = row_sizes(left, right)
    row = np.repeat(np.repeat(np.arange(len(left[0]) - 1), np.diff(left[0])), size)
    column = take_rows(right, left[1])[1]
    first = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(column) != 0))[:len(row)])
    return row[first], column[first], np.diff(np.append(first, len(row)))


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level tokenizer files write for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Encode and align pieces of text, remembering about ``KNOWN_PIECES`` of them."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True  # their names in a text are ordinary text
        letters = _byte_letters()
        special = set(self._a.get_added_tokens_decoder())
        a_bytes = {i: b"" if i in special else bytes(map(letters.__getitem__, p)) for p, i in self._a.get_vocab().items()}
        self._b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("this model has pieces that go on after a space or line break")
        self._b_bytes = [bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace(SPACE, " ").encode()
                         for i, p in enumerate(pieces)]
        self._a_length = np.array([len(a_bytes.get(i, b"")) for i in range(max(a_bytes) + 1)])
        self._b_length = np.array([len(b) for b in self._b_bytes])
        # How each id is written in a list of groups: first of A's in its group, after another one, first of B's.
        self._ids = max(len(self._a_length), len(self._b_length))
        written = np.array([f"{mark}{i}".encode() for mark in ";,|" for i in range(self._ids)])
        self._letters = written.view(np.uint8).reshape(len(written), -1)
        self._width = np.count_nonzero(self._letters, axis=1)
        # Pieces by their row in the matrices, the next row, how often each was taken, and the matrices, in parts while they grow.
        self._known: dict[str, int] = {}
        self._next = count()
        self._taken = np.empty(0, np.int64)
        none = np.zeros(1, np.int64)
        self._parts = [(np.empty((0, 4), np.int64), (none, np.empty(0, np.int32)), (none, np.empty(0, np.int64)))]

    def _forget(self) -> None:
        """Keep the pieces that came more than once since the last time, unless they are most of all."""
        (counts, tokens, links), = self._parts
        kept = np.flatnonzero(self._taken > 1)
        kept = kept[:0] if 2 * len(kept) > KNOWN_PIECES else kept
        row = np.full(len(counts) + 1, -1)  # the last one stands for pieces without a row
        row[kept] = np.arange(len(kept))
        self._known = {p: i for p, i in zip(self._known, row[list(self._known.values())].tolist()) if i >= 0}
        self._next = count(len(kept))
        self._taken = np.zeros(len(kept), np.int64)
        self._parts = [(counts[kept], take_rows(tokens, kept), take_rows(links, kept))]

    def _align(self, pieces: list[str]) -> None:
        """Encode ``pieces`` as one text and keep what each has. A piece that does not come back as it was has row -1."""
        text = "".join(pieces)
        a = np.array(self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        # The line break keeps the model's own space apart from the text.
        b_ids = self._b.encode("\n" + text, num_threads=1)[2:]
        if b"".join(map(self._b_bytes.__getitem__, b_ids)) != text.encode():
            if len(pieces) == 1:
                self._known[text] = -1
            else:
                self._align(pieces[:len(pieces) // 2])
                self._align(pieces[len(pieces) // 2:])
            return
        b = np.array(b_ids, np.int64)
        a_end, b_end = np.cumsum(self._a_length[a]), np.cumsum(self._b_length[b])
        size = int(a_end[-1])
        # Tokens by bytes: rows of A, and of B transposed.
        a_at, b_at, _ = row_products((np.append(0, a_end), np.arange(size)),
                                     (np.arange(size + 1), np.repeat(np.arange(len(b)), self._b_length[b])))
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        a_cut, b_cut = (np.append(0, np.searchsorted(e, ends) + 1) for e in (a_end, b_end))
        # Tokens by groups. A group's pairs are only counted: a long one would have very many.
        a_group, b_group = (np.repeat(np.arange(len(ends)), np.diff(cut)) for cut in (a_cut, b_cut))
        shared = np.append(0, np.cumsum(row_sizes((np.arange(len(a) + 1), a_group), (b_cut, np.arange(len(b))))))
        # Each group's tokens of A, then those of B, as places in the table of written ids.
        tokens = np.empty(len(a) + len(b), np.int32)
        a_mark, b_mark = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        a_mark[a_cut[:-1]], b_mark[b_cut[:-1]] = 0, 2
        tokens[np.arange(len(a)) + b_cut[a_group]] = a + a_mark * self._ids
        tokens[np.arange(len(b)) + a_cut[b_group + 1]] = b + b_mark * self._ids
        # Groups, tokens and links up to each piece's end.
        g = np.append(0, np.searchsorted(ends, np.cumsum([len(p.encode()) for p in pieces])) + 1)
        i, k = a_cut[g], b_cut[g]
        self._parts.append((np.diff(np.stack([i, k, g, shared[i]], axis=1), axis=0), (i + k, tokens),
                            (np.searchsorted(a_at, i), a[a_at] << 32 | b[b_at])))
        self._known.update(zip(pieces, self._next))

    def align(self, texts: list[str | None]) -> list[tuple]:
        """For each text: tokens of A and of B, groups, pairs within groups, the groups' text, and the links' id pairs.

        A text that is NULL, empty or not what its tokens stand for has none of them.
        """
        split = [PIECES.findall(" " + t) if t else [] for t in texts]
        if len(self._known) > KNOWN_PIECES:
            self._forget()
        new = set(chain.from_iterable(split)).difference(self._known)
        blank = {p for p in new if p[-1].isspace()}  # these only end a text, so nothing may follow them
        for piece in blank:
            self._align([piece])
        rest = sorted(new - blank)
        for low in range(0, len(rest), JOINED_PIECES):
            self._align(rest[low:low + JOINED_PIECES])
        counts, tokens, links = zip(*self._parts)
        counts, tokens, links = np.concatenate(counts), add_rows(tokens), add_rows(links)
        self._parts = [(counts, tokens, links)]

        rows = np.fromiter(map(self._known.__getitem__, chain.from_iterable(split)), np.int64)
        size = np.array([len(pieces) for pieces in split], np.int64)
        whole = np.diff(np.append(0, np.cumsum(rows < 0))[np.append(0, np.cumsum(size))]) == 0
        rows = rows[np.repeat(whole, size)]
        self._taken = np.bincount(rows, minlength=len(counts)) + np.pad(self._taken, (0, len(counts) - len(self._taken)))
        ends = np.append(0, np.cumsum(size * whole))
        sums = np.diff(np.append(np.zeros((1, 4), np.int64), np.cumsum(counts[rows], axis=0), axis=0)[ends], axis=0)
        (token_ends, tokens), (link_ends, links) = take_rows(tokens, rows), take_rows(links, rows)
        letters = self._letters[tokens]
        text = letters[letters != 0].tobytes().decode()
        at = np.append(0, np.cumsum(self._width[tokens]))[token_ends[ends]].tolist()
        cut = link_ends[ends].tolist()
        return [(*n, text[at[i] + 1:at[i + 1]], links[cut[i]:cut[i + 1]]) for i, n in enumerate(sums.tolist())]


ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, "
           "links array<struct<a:int,b:int,n:int>>")


def align_tokens(docs: DataFrame, tokenizer_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Tokens, groups and links of every text of ``docs`` (``doc_id``, ``text``), one row each.

    ``groups`` lists the ids of each group, as in ``a1,a2|b1;a3|b2,b3``. ``links`` counts the links of each pair of ids,
    ``n_group_links`` the pairs of tokens within groups. A text that is NULL, empty or not what its tokens stand for has
    zeros and an empty text. The files default to byte_bpe_50k.json and piece_bpe_32k.model in TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(tokenizer_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    with open(model_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        files = docs.sparkSession.sparkContext.broadcast((tokenizer, f.read()))

    def align(batches):
        aligner = Aligner(*files.value)
        for batch in batches:
            low = 0
            for texts in slices_of_text(batch["text"]):
                part, low = batch.slice(low, len(texts)), low + len(texts)
                a, b, groups, shared, text, links = zip(*aligner.align(texts.to_pylist()))
                pairs, n = zip(*[np.unique(x, return_counts=True) for x in links])
                flat = np.concatenate(pairs)
                cells = pa.StructArray.from_arrays([pa.array((flat >> 32).astype(np.int32)), pa.array(flat.astype(np.int32)),
                                                    pa.array(np.concatenate(n).astype(np.int32))], ["a", "b", "n"])
                cuts = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(groups, pa.int64()),
                     pa.array([len(x) for x in links], pa.int64()), pa.array(shared, pa.int64()), pa.array(text, pa.string()),
                     pa.ListArray.from_arrays(cuts, cells)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).mapInArrow(align, ALIGNED)


def _least_count(pairs: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` of ``pairs`` reach with their ``count``."""
    digits = F.length(F.bin("count"))
    sizes = dict(pairs.groupBy(digits.alias("digits")).agg(F.count(F.lit(1))).collect())  # 63 rows at most
    return next(2 ** d for d in range(64) if sum(n for digits, n in sizes.items() if digits > d) <= most)


def score_links(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Replace ``links`` by how well all texts together support them.

    A pair's count is how many links hold it in all texts. ``count_sum`` adds up the counts over a row's links, ``n_best``
    counts the links whose pair is its B token's most frequent one, ties included. The most frequent pairs, at most
    ``frequent``, are broadcast; the links of the others are shuffled.
    """
    rows = stage(aligned.withColumn("_row", F.monotonically_increasing_id()), "token-links")
    each = rows.select("_row", F.inline("links"))
    pairs = stage(each.groupBy("a", "b").agg(F.sum("n").alias("count")), "token-pairs")
    least = _least_count(pairs, frequent)
    top = pairs.groupBy("b").agg(F.max("count").alias("top"))
    counts = pairs.join(top, "b").select("a", "b", "count", (F.col("count") == F.col("top")).alias("best"))
    common = F.broadcast(counts.where(F.col("count") >= least))
    other = each.join(common, ["a", "b"], "left_anti").join(counts.where(F.col("count") < least), ["a", "b"])
    support = each.join(common, ["a", "b"]).unionByName(other).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return rows.drop("links").join(support, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
