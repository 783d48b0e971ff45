"""Token links, groups and their support against loops over the bytes of whole encoded texts."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import DOCS, make_docs
from tillspark.llm import token_alignment


def byte_owners(tokens: list[bytes]) -> list[int]:
    return [i for i, t in enumerate(tokens) for _ in t]


@pytest.fixture(scope="module")
def plain():
    """Encode a whole text with both libraries and compare byte by byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = token_alignment._byte_letters()

    def align(text):
        if not text:
            return [], [], [], []
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            return [], [], [], []
        links = sorted(set(zip(byte_owners(a_bytes), byte_owners(b_bytes))))
        a_ends, b_ends = np.cumsum([len(t) for t in a_bytes]), np.cumsum([len(t) for t in b_bytes])
        groups, i, k = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            j, m = a_ends.tolist().index(end) + 1, b_ends.tolist().index(end) + 1
            groups.append((a_ids[i:j], b_ids[k:m]))
            i, k = j, m
        return a_ids, b_ids, groups, [(a_ids[x], b_ids[y]) for x, y in links]
    return align


@pytest.mark.parametrize("frequent", [100_000, 3])
def test_alignment_equals_a_comparison_byte_by_byte(spark, plain, frequent):
    texts = [t if t is None else t[:2000] for _, t, *_ in make_docs(60)] + [
        "a ▁ b", "<|endoftext|> <s>", "  two  \t\r\n x\ty\rz  ", "tail \n", "tab\t", "日本語🙂 ﬁ  x", "x\x1c \x1cy", "  a", "0" * 500]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = token_alignment.score_links(token_alignment.align_tokens(rows), frequent).collect()
    want = [plain(t) for t in texts]
    count = Counter(pair for *_, links in want for pair in links)
    top = {}
    for (_, b), n in count.items():
        top[b] = max(n, top.get(b, 0))
    assert len(got) == len(texts)
    for r in got:
        a, b, groups, links = want[r["doc_id"]]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"]) == (len(a), len(b), len(groups), len(links), text)
        assert r["n_group_links"] == sum(len(x) * len(y) for x, y in groups)
        assert r["n_best"] == sum(count[p] == top[p[1]] for p in links) and r["count_sum"] == sum(count[p] for p in links)


def test_frequent_pieces_are_encoded_once(plain, monkeypatch):
    monkeypatch.setattr(token_alignment, "KNOWN_PIECES", 40)
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    encoded, encode = [], aligner._align
    monkeypatch.setattr(aligner, "_align", lambda pieces: encoded.extend(pieces) or encode(pieces))
    for i in range(30):
        texts = [f"the same words, then {i}a {i}b {i}c {i}d {i}e", None, f"same {i} ▁ words" if i % 7 == 6 else "", "words \n"]
        for text, (n_a, n_b, n_groups, shared, written, links) in zip(texts, aligner.align(texts), strict=True):
            a, b, groups, pairs = plain(text)
            assert (n_a, n_b, n_groups, shared) == (len(a), len(b), len(groups), sum(len(x) * len(y) for x, y in groups))
            assert written == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
            assert sorted(zip((links >> 32).tolist(), (links & 0xFFFFFFFF).tolist())) == sorted(pairs)
    assert encoded.count(" same") == 1


def test_products_of_sparse_matrices():
    rng = np.random.default_rng(1)
    for _ in range(50):
        cuts = np.sort(rng.integers(0, 12, 4))
        left = np.append(np.append(0, cuts), 12), np.arange(12)
        owner = np.sort(rng.integers(0, 5, 12))
        row, column, value = token_alignment.row_products(left, (np.arange(13), owner))
        dense = np.zeros((5, 5), int)
        np.add.at(dense, (np.repeat(np.arange(5), np.diff(left[0])), owner), 1)
        assert [tuple(x) for x in np.argwhere(dense)] == list(zip(row, column)) and dense[row, column].tolist() == value.tolist()


@pytest.mark.parametrize("most, least", [(0, 1024), (1, 8), (3, 8), (4, 4), (5, 2), (6, 1), (100, 1)])
def test_as_many_frequent_pairs_as_allowed_are_set_apart(spark, most, least):
    pairs = spark.createDataFrame([(n,) for n in (1, 3, 4, 5, 7, 1000)], "count long")
    got = token_alignment._least_count(pairs, most)
    assert got == least and pairs.where(f"count >= {got}").count() <= most


def test_no_rows_and_no_texts(spark):
    assert token_alignment.score_links(token_alignment.align_tokens(spark.createDataFrame([], DOCS))).count() == 0
    bare = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert {tuple(r) for r in token_alignment.score_links(token_alignment.align_tokens(bare)).collect()} == {
        (None, 0, 0, 0, 0, 0, "", 0, 0), (1, 0, 0, 0, 0, 0, "", 0, 0)}
