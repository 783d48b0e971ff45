"""Find toxic passages and score documents for toxicity.

Labelled texts give every token a log-odds score between toxic and other texts, by how many
texts hold it and under a Dirichlet prior that follows its overall frequency. A linear-time scan of a
text finds all its maximal-scoring passages. How high a passage must score to mean anything
depends on the text's length: the largest score of a harmless text follows an
extreme-value distribution, which is fitted on the labelled texts. A document's score
is the calibrated evidence of its significant passages.

A token is a lower-cased run of letters. It takes the score of its longest known
beginning of ``STEMS`` letters, so that inflected and compound forms share their evidence.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillspark.llm.text import shingle_hashes, stage
from tillspark.session import use_small_batches

STEMS = (3, 4, 5, 6)
TRAIN_ROWS = 12_000
PRIOR = 0.01
PRIOR_TEXTS = 0.5
NEUTRAL_TEXTS = 3
MIN_Z = 4.0
EXPECTED = 0.01
KNOWN_TOKENS = 400_000
_LETTERS = re.compile(r"[^\W\d_]+")


def tokens(text: str | None) -> list[str]:
    return _LETTERS.findall((text or "").lower())


def stems(token: str) -> set[str]:
    """Beginnings of a token; a token that is no longer than one of them counts as a whole word, marked by a blank."""
    return {token[:n] if len(token) > n else token + " " for n in STEMS}


def maximal_segments(scores: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of a text, each as (first token, end, score).

    ``scores`` lists the positions that carry a score of their own; every other token
    scores ``gap`` (at most 0). Candidates lie on a stack with the running sums at their ends.
    A new one merges with the nearest candidate that starts lower, if it also ends higher.
    """
    done: list[tuple[int, int, float, float]] = []
    found: list[tuple[int, int, float, float]] = []  # first, end, sum before, sum after
    total, last = 0.0, -1
    for pos, score in scores:
        total += gap * (pos - last - 1)
        before, total, last = total, total + score, pos
        if score <= 0:
            continue
        first, low = pos, before
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0:  # nothing earlier starts lower, so nothing earlier can grow any more
                done += found
                found = [(first, pos + 1, low, total)]
                break
            if found[k][3] >= total:
                found.append((first, pos + 1, low, total))
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
    return [(a, b, high - low) for a, b, low, high in done + found]


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the extreme-value distribution's ``rate`` and ``scale``, and the calibration."""

    scores: dict[str, float | None]  # None: a stem that scores like any token, unlike its own beginning
    gap: float
    rate: float
    scale: float
    slope: float = 1.0
    offset: float = 0.0
    known: dict[str, float | None] = field(default_factory=dict, compare=False)

    def token_scores(self, words: list[str]) -> list[tuple[int, float]]:
        """Position and score of the tokens that have a score of their own. Scores are remembered, up to a bound."""
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > KNOWN_TOKENS:
            self.known.clear()
            new = set(words)
        for word in new:
            found = [s for s in stems(word) if s in self.scores]
            self.known[word] = self.scores[max(found, key=len)] if found else None
        return [(i, s) for i, s in enumerate(map(self.known.__getitem__, words)) if s is not None]

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """Significant passages as (first token, end, score): under ``EXPECTED`` are due in a harmless text this long."""
        words = tokens(text)
        known = self.token_scores(words)
        if not any(s > 0 for _, s in known):
            return []
        return [p for p in maximal_segments(known, self.gap) if self.surprise(p[2], len(words)) >= -math.log(EXPECTED)]

    def surprise(self, score: float, length: int) -> float:
        """Minus the log of how many passages of this score a harmless text of this length is due to hold."""
        return self.rate * score - math.log(max(self.scale * max(length, 1), 1e-12))

    def evidence(self, text: str | None) -> float:
        found = self.passages(text)
        return min(50.0, sum(self.surprise(s, b - a) for a, b, s in found)) if found else 0.0

    def probability(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-(self.slope * self.evidence(text) + self.offset)))


def _score_stems(counted: DataFrame) -> DataFrame:
    """Add each stem's log-odds between toxic and other texts, and their z value, to its counts in both."""
    total = F.broadcast(counted.agg(F.sum("toxic").alias("_toxic"), F.sum("other").alias("_other"), F.count(F.lit(1)).alias("_stems")))
    prior = PRIOR * (F.col("toxic") + F.col("other")) + PRIOR_TEXTS
    priors = PRIOR * (F.col("_toxic") + F.col("_other")) + PRIOR_TEXTS * F.col("_stems")
    a, b = F.col("toxic") + prior, F.col("other") + prior
    odds = F.log(a / (F.col("_toxic") + priors - a)) - F.log(b / (F.col("_other") + priors - b))
    return (counted.join(total).withColumn("odds", odds).withColumn("z", F.col("odds") / F.sqrt(1 / a + 1 / b))
            .select("token", "toxic", "other", "odds", "z"))


def _exceptions(weak: DataFrame, strong: DataFrame) -> list[str]:
    """Stems of ``weak`` with a beginning in ``strong``: words that tell nothing, unlike how they begin."""
    starts = F.filter(F.array(*(F.when(F.length("token") > n, F.left("token", F.lit(n))) for n in STEMS)), F.isnotnull)
    begun = weak.select(F.col("token").alias("_whole"), F.explode(starts).alias("token"))
    return [r[0] for r in begun.join(F.broadcast(strong.select("token")), "token", "left_semi").select("_whole").distinct().collect()]


def _rate(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive root of sum(share * exp(rate * score)) = 1, which exists as the mean score is negative."""
    low, high = 1e-3, 1.0
    while (share * np.exp(high * scores)).sum() < 1 and high < 64:
        high *= 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if (share * np.exp(mid * scores)).sum() < 1 else (low, mid)
    return low


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn a model from ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    Uses at most ``rows`` labelled documents, chosen by a hash of their id; the sample's bound
    is what allows the broadcast and the small model on the driver. NULL labels do not count. Without
    examples of both kinds the model scores every text below one half.
    """
    use_small_batches(docs.sparkSession)
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))

    @F.pandas_udf("long")
    def lowest_shingle(texts: pd.Series) -> pd.Series:
        return pd.Series([int(s[0].view(np.int64)) if len(s := shingle_hashes(t, 4)) else 0 for t in texts])

    # Copies of one text would pass off its chance words as toxic. Near copies mostly share their lowest shingle hash.
    alike = Window.partitionBy("_lowest", "toxic").orderBy("doc_id", "text")
    texts = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .withColumn("_lowest", lowest_shingle("text")).withColumn("_n", F.row_number().over(alike))
                  .where("_n = 1").select("text", "toxic"), "labelled-texts")

    def count(batches):
        seen: dict[str, list[int]] = {}
        for pdf in batches:
            for text, toxic in zip(pdf["text"], pdf["toxic"]):
                for stem in set().union(*map(stems, set(tokens(text)))):
                    seen.setdefault(stem, [0, 0])[int(toxic == 1)] += 1
        yield pd.DataFrame([(w, *n) for w, n in seen.items()], columns=["token", "other", "toxic"])

    counted = texts.mapInPandas(count, "token string, other long, toxic long").groupBy("token").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    counted = stage(counted, "stem-counts")
    toxic, other, stems_seen = counted.agg(F.sum("toxic"), F.sum("other"), F.count(F.lit(1))).first()
    if not toxic or not other:
        return ToxicityModel({}, -0.01, 1.0, 1.0, 1.0, -1.0)
    scored = stage(_score_stems(counted), "stem-scores")
    # Only stems that tell toxic from other texts, and those that begin like one but do not, reach the driver.
    clear = F.abs("z") >= MIN_Z
    weak = scored.where(~clear).agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("other"), F.lit(0))).first()
    rest = min(-0.01, math.log((weak[0] + 1) / toxic) - math.log((weak[1] + 1) / other))
    strong = clear & (F.abs("odds") > 0.5)
    table = scored.where(strong).toPandas()
    odds, share = table["odds"].to_numpy(float), (table["other"].to_numpy(float) + 0.5) / (other + 0.5 * stems_seen)
    rate = _rate(np.append(odds, rest), np.append(share, 1 - share.sum()))
    scores: dict[str, float | None] = dict(zip(table["token"], odds.tolist()))
    plain = _exceptions(scored.where(~strong & (F.col("other") >= NEUTRAL_TEXTS)), scored.where(strong))
    model = ToxicityModel(scores | dict.fromkeys(plain), rest, rate, 1.0)

    def best(batches):
        for pdf in batches:
            rows = []
            for text, toxic in zip(pdf["text"], pdf["toxic"]):
                words = tokens(text)
                top = max((s for _, _, s in maximal_segments(model.token_scores(words), model.gap)), default=0.0)
                rows.append((int(toxic == 1), len(words) * math.exp(-model.rate * top)))
            yield pd.DataFrame(rows, columns=["toxic", "chance"])

    sample = texts.mapInPandas(best, "toxic int, chance double").toPandas()  # one narrow row per training text
    harmless = sample[(sample["toxic"] == 0) & (sample["chance"] > 0)]["chance"]
    scale = len(harmless) / harmless.sum() if len(harmless) else 1.0
    model = ToxicityModel(model.scores, rest, rate, scale)

    def weigh(batches):
        for pdf in batches:
            yield pd.DataFrame({"toxic": (pdf["toxic"] == 1).astype(int), "x": [model.evidence(t) for t in pdf["text"]]})

    sample = texts.mapInPandas(weigh, "toxic int, x double").toPandas()
    slope, offset = _calibrate(sample["x"].to_numpy(), sample["toxic"].to_numpy())
    return ToxicityModel(model.scores, rest, rate, scale, slope, offset)


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (not below 0) and offset of a ridge logistic regression of ``y`` on ``x``, by Newton steps."""
    a = np.stack([x, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        ridge = np.array([0.1, 0.01])
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag(ridge), a.T @ (y - p) - ridge * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(w[0]), 0.0), float(w[1])


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of a text column. NULL and empty texts have no passages and score low."""
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)  # the telling stems of a bounded sample

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.probability(t) for t in texts], dtype=float)

    return score(text)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of each row of ``docs``."""
    return docs.select("doc_id", toxicity(docs.sparkSession, model, F.col("text")).alias("score"))
