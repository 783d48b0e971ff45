"""Score texts with a language model that sums over all subword segmentations.

A word's probability is the sum over every path through its lattice. The arcs are the
pieces of an existing unigram vocabulary, and one arc spans the whole word with the
frequency that the corpus gives it. The vocabulary's own scores segment the corpus's distinct
words once; how often each piece is used there then adjusts its score. The share of single-occurrence words in the corpus
sets the weight of the paths through pieces, so a word the corpus does not hold still has a
probability that fits its spelling.

Word frequencies differ by language. A text's probability is therefore the sum, over the corpus's
languages, of the language's share times the text's probability in it. The text's own language
is not asked for. The most frequent languages have a word model each; all others have one together.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillspark.llm.text import ascii_lower, split_words, stage
from tillspark.llm.unigram import START, all_segmentations, best_segmentation, forward_over_trie, load_vocabulary

SMOOTHING = 0.1
HEAD_WORDS = 100_000
LANGUAGES = 8
LANGUAGE_WEIGHT = 0.95
PRIOR_PIECES = 10_000


def _fitted_vocabulary(words: DataFrame, model_file: str | None) -> tuple[dict[bytes, float], float]:
    """The vocabulary's log probabilities after one look at the distinct ``word`` values, and the chance that a piece is a word's last.

    The existing scores count like ``PRIOR_PIECES`` observed pieces.
    """
    existing = load_vocabulary(model_file)
    vocabulary = words.sparkSession.sparkContext.broadcast(existing)

    def pieces(batches):
        step, start, used = best_segmentation(vocabulary.value), START.encode(), Counter()
        for pdf in batches:
            keys = {start + w.encode("utf-8", "surrogatepass") for w in pdf["word"]}
            used[b""] += len(keys)
            for word, states in forward_over_trie(keys, (0.0, 0, 0), step):
                end = len(word)
                while end:
                    last = states[end][2]
                    used[word[last:end]] += 1
                    end = last
        yield pd.DataFrame({"piece": list(used), "n": list(used.values())})

    # One row for each piece of the vocabulary at most.
    found = words.select("word").mapInPandas(pieces, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    used = {bytes(r["piece"]): r["n"] for r in found}
    kinds = used.pop(b"", 0)
    total = sum(used.values())
    fitted = {piece: math.log((used.get(piece, 0) + PRIOR_PIECES * math.exp(p)) / (total + PRIOR_PIECES))
              for piece, p in existing.items()}
    return fitted, (kinds + 1) / (total + 4)


def _spelling_scores(words: DataFrame, model_file: str | None) -> DataFrame:
    """Add ``spelled``: natural log of a word's summed probability over all segmentations into pieces.

    The words' probabilities sum to one at most, as each piece may be the last.
    """
    fitted, stop = _fitted_vocabulary(words.where("seen > 0"), model_file)
    vocabulary = words.sparkSession.sparkContext.broadcast({piece: p + math.log(1 - stop) for piece, p in fitted.items()})

    def spell(batches):
        step, start, end = all_segmentations(vocabulary.value), START.encode(), math.log(stop / (1 - stop))
        for pdf in batches:
            keys = [start + w.encode("utf-8", "surrogatepass") for w in pdf["word"]]
            score = {word: states[-1] for word, states in forward_over_trie(set(keys), 0.0, step)}
            yield pdf.assign(spelled=[score[k] + end for k in keys])

    return words.mapInPandas(spell, words.schema.simpleString()[7:-1].replace(":", " ") + ", spelled double")


def score_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Score every text; learn from those whose crc32 of ``doc_id`` as text leaves a remainder by 10.

    Per row of ``docs`` (``doc_id``, ``text``): ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that the training texts hold), ``train_tokens``, ``base_score`` (log10 probability under the smoothed word
    frequencies alone) and ``score`` (log10 probability under the lattice model). NULL is an empty text: one end. Ids
    are told apart by value; rows with the same id are scored as one text.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    docs = docs.select("doc_id", "text", lang.alias("lang"), held_out.alias("held_out"))
    ends = docs.where("NOT held_out").count()
    main = docs.where("NOT held_out").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    groups = [(F.col("lang").eqNullSafe(F.lit(r["lang"])), r["count"]) for r in main]
    others = ends - sum(r["count"] for r in main)
    if others:
        groups.append((~reduce(or_, [is_lang for is_lang, _ in groups]), others))
    tokens = docs.select("doc_id", "held_out", "lang", F.explode(split_words(ascii_lower(F.col("text")))).alias("word"))
    in_lang = [f"seen_{i}" for i in range(len(groups))]
    learns = ~F.col("held_out")
    counts = stage(tokens.groupBy("word").agg(
        F.count_if(learns).alias("seen"), F.count(F.lit(1)).alias("used"),
        *[F.count_if(learns & is_lang).alias(c) for c, (is_lang, _) in zip(in_lang, groups)]), "word-counts")
    sums = counts.agg(F.count_if(F.col("seen") > 0).alias("kinds"), F.count_if(F.col("seen") == 1).alias("once"),
                      *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["seen", *in_lang]]).first()
    total, kinds = sums["seen"] + ends, sums["kinds"] + (ends > 0)
    below = SMOOTHING + total + SMOOTHING * kinds  # N + 0.1 * (V + 1)
    spelling = min(0.5, max(sums["once"], 1) / max(total, 2))
    sizes = [sums[c] + texts for c, (_, texts) in zip(in_lang, groups)]

    def in_language(seen_there, size: int, seen):
        return (1 - spelling) * (LANGUAGE_WEIGHT * seen_there / max(size, 1) + (1 - LANGUAGE_WEIGHT) * seen / max(total, 1))

    # An unseen word stays in log space: a long one is less likely than the smallest double.
    unseen = (F.col("spelled") + math.log(spelling)) / math.log(10)
    models = [f"model_{i}" for i in range(len(groups))]
    scored = stage(_spelling_scores(counts, model_file).select(
        "word", "used", (F.col("seen") > 0).cast("long").alias("known"),
        F.log10((F.col("seen") + SMOOTHING) / F.lit(float(below))).alias("base"),
        *[F.when(F.col("seen") == 0, unseen).otherwise(
            F.log10(in_language(F.col(c), size, F.col("seen")) + spelling * F.exp("spelled"))).alias(m)
          for m, c, size in zip(models, in_lang, sizes)]), "word-scores")

    # The most used words are looked up in place. What is left, a small part of all tokens, is joined by a shuffle.
    values = ["known", "base", *models]
    head = stage(scored.orderBy(F.desc("used"), "word").limit(HEAD_WORDS).drop("used"), "head-words")
    looked = tokens.select("doc_id", "word").join(F.broadcast(head), "word", "left")
    parts = stage(looked.groupBy("doc_id", F.when(F.col("known").isNull(), F.col("word")).alias("word")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in values]), "document-words")
    rest = parts.where("word IS NOT NULL").select("doc_id", "word", "n").join(scored.drop("used"), "word").select(
        "doc_id", "n", *[(F.col(c) * F.col("n")).alias(c) for c in values])
    words = parts.where("word IS NULL").drop("word").unionByName(rest).groupBy("doc_id").agg(
        *[F.sum(c).alias(c) for c in ["n", *values]])
    ended = [math.log10(max(size, 1) / max(sum(sizes), 1)) + math.log10(max(in_language(texts, size, ends), 0.1 / below))
             for (_, texts), size in zip(groups, sizes)]
    whole = [F.coalesce(m, F.lit(0.0)) + e for m, e in zip(models, ended)] or [F.lit(math.log10(0.1))]
    top = F.greatest(*whole) if len(whole) > 1 else whole[0]
    every = sum((F.pow(F.lit(10.0), x - top) for x in whole), F.lit(0.0))
    return docs.select("doc_id", "held_out").join(words, "doc_id", "left").select(
        "doc_id", "held_out", (F.coalesce("n", F.lit(0)) + 1).alias("n_tokens"),
        (F.coalesce("known", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.coalesce("base", F.lit(0.0)) + math.log10((ends + SMOOTHING) / below)).alias("base_score"),
        (top + F.log10(every)).alias("score"))
