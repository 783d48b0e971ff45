"""Token files, token counts, language model, shards and mixture against plain Python versions."""

from __future__ import annotations

import itertools
import json
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import DOCS, make_docs
from tillspark.llm import hilbert_shards, lattice_model, mixture, token_counts, token_files, unigram

ROWS = make_docs()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(4).cache()


def plain_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def test_token_files_hold_every_text_in_id_order(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = token_files.write_token_files(docs)
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for key, text, *_ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(got[key]) == (key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_document(spark, path, ROWS[5][0]) == tokenizer.encode(ROWS[5][1]).ids + [0]
    assert token_files.read_document(spark, path, 2) is None


def test_names_of_special_tokens_are_encoded_as_the_library_does():
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        file = f.read()
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|>b c", "no <|end|> here", ""]
    want = [np.array(Tokenizer.from_str(file).encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert token_files.TextEncoder(file).encode(texts) == want and want[1] == np.array([50256], "<u4").tobytes()


def test_texts_encode_as_the_library_does_with_each_word_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.TextEncoder(f.read())
    library, given = encoder._tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)
    encoder._tokenizer = Counting()
    # Made-up texts with every kind of sign that may follow a word.
    texts = ["we harbour, harbour. harbour! (harbour) harbour.\nAnd harbour", "", " x", "don't can't's O'Neil's, a a, a'", "two  blanks,  end ",
             "\u00fc\u00df, \u00e9t\u00e9\u0301. n\u00b2, \u01bb! \u4e2d\u6587, \u00d7y, x\u00a0y, 3rd, a1,b2 _c_, d\x00e tab\tin\r\nline, \U0001f600ok, A\u0130."]
    assert encoder.encode(texts) == [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode([]) == []
    assert " ".join(given).count("harbour") == 2  # alone and behind a bracket


def test_token_files_take_no_rows_and_rows_without_id(spark):
    empty = spark.createDataFrame([], DOCS)
    assert token_files.read_token_files(spark, token_files.write_token_files(empty)).count() == 0
    odd = spark.createDataFrame([(None, "x"), (3, "x"), (3, None)], "doc_id long, text string")
    got = token_files.read_token_files(spark, token_files.write_token_files(odd)).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, 3, 3] and got[0]["start"] == 0 and got[1]["start"] == 2


def every_segmentation(word, vocabulary):
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        edges = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(word)]
        parts = [word[a:b] for a, b in zip(edges, edges[1:])]
        if all(p in vocabulary for p in parts):
            yield sum(vocabulary[p] for p in parts), len(parts)


def test_forward_recursions_match_all_segmentations():
    vocabulary = {b"a": -1.0, b"b": -2.0, b"ab": -2.5, b"ba": -3.0, b"aba": -4.5, b"c": -5.0}
    words = [b"a", b"ab", b"aba", b"abab", b"ababc", b"abba", b"b", b"bca", b"cabab"]
    best = {w: s[-1] for w, s in unigram.forward_over_trie(words, (0.0, 0, 0), unigram.best_segmentation(vocabulary))}
    total = {w: s[-1] for w, s in unigram.forward_over_trie(words, 0.0, unigram.all_segmentations(vocabulary))}
    for word in words:
        found = list(every_segmentation(word, vocabulary))
        assert best[word][0] == pytest.approx(max(found)[0])
        assert best[word][1] in {n for s, n in found if s == pytest.approx(max(found)[0])}
        assert total[word] == pytest.approx(math.log(sum(math.exp(s) for s, _ in found)))


def test_vocabulary_is_a_distribution():
    assert sum(map(math.exp, unigram.load_vocabulary().values())) == pytest.approx(1)


def test_token_counts(docs):
    vocabulary = unigram.load_vocabulary()
    step = unigram.best_segmentation(vocabulary)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_counts.count_tokens(docs).collect()}
    for key, text, *_ in ROWS[:7] + ROWS[20:40]:
        words = [unigram.START.encode() + w for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())]
        alone = [next(iter(unigram.forward_over_trie([w], (0.0, 0, 0), step)))[1][-1][1] for w in words]
        assert got[key] == (len(words), sum(alone))


def test_language_model_scores(docs, spark):
    got = {r["doc_id"]: r for r in lattice_model.score_documents(docs).collect()}
    held = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k, *_ in ROWS}
    count = Counter(w for k, t, *_ in ROWS if not held[k] for w in [*plain_words(t), None])
    total = sum(count.values())
    assert len(got) == len(ROWS)
    for key, text, *_ in ROWS:
        tokens = [*plain_words(text), None]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in tokens)
        row = got[key]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[key], len(tokens), total)
        assert row["n_known"] == sum(count[w] > 0 for w in tokens)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert lattice_model.score_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_texts_of_every_language_have_a_word_model(spark):
    """Twelve made-up languages without common words: knowing the language makes each word likelier than in the whole corpus."""
    rows = [(i, " ".join(f"{'abcdefghijkl'[i % 12]}{'mnopq'[j % 5]}" for j in range(i, i + 40)), f"l{i % 12:02}") for i in range(240)]
    got = lattice_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(got) == 240 and all(r["score"] > r["base_score"] for r in got)


def test_most_held_out_texts_score_above_the_word_frequencies(spark):
    """The smoothed frequencies give every unseen word the same value, however many there are, so they win on small corpora."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")
    held = lattice_model.score_documents(spark.read.parquet(path)).where("held_out")
    assert held.where("score > base_score").count() > 0.5 * held.count()


def test_curve_visits_every_cell_in_steps_of_one():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    place = hilbert_shards.hilbert_index(grid, 3)
    assert sorted(place) == list(range(512))
    path = grid[np.argsort(place)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_shards_hold_every_document_once(docs, spark):
    got = hilbert_shards.shard_contents(docs, 7).collect()
    texts = {k: (t or "").encode() for k, t, *_ in ROWS}
    assert sorted(r["doc_id"] for r in got) == sorted(texts)
    assert all(r["size"] == len(texts[r["doc_id"]]) + 16 and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]]) for r in got)
    shards = {}
    for r in got:
        shards.setdefault(r["shard"], []).append(r["slot"])
    assert set(shards) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert hilbert_shards.shard_contents(spark.createDataFrame([], DOCS)).count() == 0


def test_targets_share_all_words_by_weight_up_to_three_times_a_source(spark):
    sizes = {"a": 10, "b": 1000, "c": 50, "d": 0, None: 300}
    got = {r["source"]: r["target"] for r in mixture.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, left, want = {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}, 1360.0, {}
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in want)
        over = [s for s in weights if s not in want and left * weights[s] / open_weight > 3 * sizes[s]]
        if not over:
            break
        want |= {s: 3.0 * sizes[s] for s in over}
        left = 1360.0 - sum(want.values())
    want |= {s: left * w / open_weight for s, w in weights.items() if s not in want}
    assert got == pytest.approx(want)


def test_permutation_is_complete():
    import pandas as pd
    for n in (1, 2, 5, 1000):
        place = mixture.permuted(*[pd.Series(x, dtype="int64") for x in (range(n), [n] * n, [7] * n)])
        assert sorted(place) == list(range(n))
    assert list(place) != list(range(1000))


def test_mixture_meets_its_targets(docs, spark):
    rows = mixture.taken_words(docs, block_words=16, slots_per_shard=100).collect()
    size = {k: len(plain_words(t)) for k, t, *_ in ROWS}
    source = {k: s for k, _, _, s, *_ in ROWS}
    assert {r["doc_id"]: r["size"] for r in rows} == size and all(r["taken"] <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert taken == pytest.approx(target, abs=48)  # three turns of blocks of 16
    assert sorted(rows) == sorted(mixture.taken_words(docs, block_words=16, slots_per_shard=100).collect())
    mixed = mixture.mixed_documents(docs, block_words=16, slots_per_shard=100)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["doc_id"]] += len(plain_words(r["text"]))
    assert words == Counter({r["doc_id"]: r["taken"] for r in rows if r["taken"]})
    assert mixture.taken_words(spark.createDataFrame([], DOCS)).count() == 0


def test_mixture_cuts_texts_as_they_stand(spark):
    """Made-up indented lines: each row is one passage of its document, and starts with the indentation of a line it starts with."""
    texts = {i: "\n".join(f"{'    ' * (j % 3)}first{i}x{j}  last" for j in range(40)) + "\n" for i in range(30)}
    docs = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in texts.items()], "doc_id long, text string, source string")
    rows = mixture.mixed_documents(docs, block_words=7).collect()
    cut = [r for r in rows if r["text"] != texts[r["doc_id"]]]
    assert len(cut) > 10 and len(cut) < len(rows) and all(r["text"] in texts[r["doc_id"]] for r in cut)
    assert all(f"\n{r['text']}" in f"\n{texts[r['doc_id']]}" for r in cut if r["text"].lstrip().startswith("first"))
