"""Near words, forms and roots against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from tillspark.llm import spelling_variants

WORDS = "word string, n long"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted([a, b], key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(n: dict[str, int], times: int = 10) -> set[tuple]:
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best is not None and n[best] >= times * n[w]:
            form[w] = best
    out = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return out


def made_up_words(seed: int) -> dict[str, int]:
    """Random words over few letters, so that many are near each other, with counts that lead over several forms."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(400)} | {"a" * 300, "a" * 299, "a" * 299 + "b"}
    return {w: rng.choice([1, 2, 9, 10, 100, 1000, 20_000]) for w in words}


@pytest.mark.parametrize("group_words", [20_000, 3])
def test_forms_and_roots_equal_those_of_all_pairs(spark, group_words):
    n = made_up_words(5)
    got = spelling_variants.group_spellings(spark.createDataFrame(list(n.items()), WORDS), group_words=group_words)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_groups(n), key=str)


def test_no_words_give_no_rows(spark):
    assert spelling_variants.group_spellings(spark.createDataFrame([], WORDS)).count() == 0


def test_runs_of_letters_are_counted_from_long_enough_words(spark):
    rows = [(None,), ("",), ("Straße STRASSE, strasse7 É-été abcdefgh",), ("xstrasse",)]
    runs = spark.createDataFrame(rows, "text string").select(
        spelling_variants.F.explode(spelling_variants.letter_runs(spelling_variants.F.col("text"), 6)).alias("word"))
    assert sorted(r["word"] for r in runs.collect()) == ["abcdefgh", "strasse", "strasse", "straße", "xstrasse"]
    assert [tuple(r) for r in spelling_variants.count_words(runs).collect()] == [("strasse", 2)]
