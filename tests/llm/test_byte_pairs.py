"""Byte-pair ids against the tiktoken library, and back to the same text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.rows import DOCS, make_docs
from tillspark.llm import byte_pairs


@pytest.fixture(scope="module")
def library():
    import tiktoken
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.load_ranks(), special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    texts = [t for _, t, *_ in make_docs()] + [
        "<|endoftext|> it's I'LL", "   x\x1c\x85\n\n  y \t", "a" * 3000, " " * 5000 + "b", "日本語のテキスト🙂👩‍👩‍👧", "\x00\x01", "12345678901 2³ ½"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = rows.select("doc_id", byte_pairs.encode(spark, "text").alias("ids")).select(
        "*", byte_pairs.decode(spark, "ids").alias("back")).collect()
    assert len(got) == len(texts)
    for doc_id, ids, back in got:
        text = texts[doc_id] or ""
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(back).decode() == text


def test_merges_take_the_leftmost_of_equal_ranks():
    rng, ranks = random.Random(3), {bytes([b]): b for b in range(256)}
    for token in (b"aa", b"ab", b"ba", b"aab", b"bab", b"aaaa", b"abab"):
        ranks[token] = len(ranks)
    pairs, parts = byte_pairs.token_pairs(ranks), []
    for _ in range(300):
        part = bytes(rng.choices(b"ab", k=rng.randint(1, 64)))
        tokens = [part[i:i + 1] for i in range(len(part))] if part not in ranks else [part]
        while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in ranks]:
            i = min(found)[1]
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
        want = [ranks[t] for t in tokens]
        assert byte_pairs.merge_bytes(part, ranks) == want
        if part not in ranks:
            parts.append((part, want))
    got = byte_pairs.merge_short_parts([p for p, _ in parts], pairs)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [want for _, want in parts]


def test_no_rows(spark):
    assert spark.createDataFrame([], DOCS).select(byte_pairs.encode(spark, "text")).count() == 0
