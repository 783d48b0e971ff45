"""Group spellings that differ by one letter under their most frequent form.

Two words are near if one inserted, deleted or replaced letter turns one into the other. They
come from composing finite-state machines: the smallest acceptor of the words, a transducer that
makes one edit, and the acceptor again. Up to the edit both words read the same letters, so the
composed machine is in the same acceptor state twice; after it, what both states accept is common.

No acceptor holds the whole vocabulary. One edit leaves the first or the last half of a word as it
is, so words are dealt by the half that they share, and each group's acceptor holds what lies
beyond it. A group of more than ``GROUP_WORDS`` words is dealt again by halves of what lies beyond.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillspark.llm.text import ascii_lower, stage

LETTERS = r"[A-Za-zÀ-ÿ]"
GROUP_WORDS = 20_000
END = ""
_KEY = ["size", "head", "tail"]


def smallest_acceptor(words: list[str]) -> tuple[list[dict[str, int]], int]:
    """Arcs of each state of the smallest acceptor of sorted distinct ``words``, and its first state.

    Arcs map a letter to the next state. An accepting state has the arc ``END``.
    """
    states: list[dict[str, int]] = []
    known: dict[tuple, int] = {}
    path: list[dict[str, int]] = [{}]
    before = ""

    def settle(depth: int) -> None:
        while len(path) > depth:
            arcs = path.pop()
            state = known.setdefault(tuple(arcs.items()), len(states))
            if state == len(states):
                states.append(arcs)
            if path:
                path[-1][before[len(path) - 1]] = state

    for word in words:
        shared = len(os.path.commonprefix([before, word]))
        settle(shared + 1)
        path.extend({} for _ in range(len(word) - shared))
        path[-1][END] = -1
        before = word
    settle(0)
    return states, len(states) - 1


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs of sorted distinct ``words`` that the acceptor accepts on both sides of one edit.

    A pair comes once for each place where the edit can be, the longer word first if they differ in length.
    """
    states, first = smallest_acceptor(words)

    @cache
    def common(p: int, q: int) -> list[str]:
        """Endings that both states accept."""
        found, todo = [], [(p, q, "")]
        while todo:
            p, q, read = todo.pop()
            for letter in states[p].keys() & states[q].keys():
                if letter == END:
                    found.append(read)
                else:
                    todo.append((states[p][letter], states[q][letter], read + letter))
        return found

    todo = [(first, "")]
    while todo:
        state, read = todo.pop()
        arcs = [(letter, after) for letter, after in states[state].items() if letter != END]
        todo.extend((after, read + letter) for letter, after in arcs)
        for letter, after in arcs:
            for rest in common(after, state):
                yield read + letter + rest, read + rest
        for (a, after_a), (b, after_b) in combinations(arcs, 2):
            for rest in common(after_a, after_b):
                yield read + a + rest, read + b + rest


def _halves(entries: DataFrame) -> DataFrame:
    """Deal each word twice: with the first half of what an edit may change fixed, and with the last half fixed.

    Halves are those of the shorter word of a pair, ``size`` letters long, so both words get the same.
    """
    open_letters = F.col("size") - F.length("head") - F.length("tail")
    first = F.floor(open_letters / 2).cast("int")
    last = (open_letters - first).cast("int")
    sides = F.array(
        F.struct(F.concat("head", F.substring("rest", F.lit(1), first)).alias("head"), "tail",
                 F.substring("rest", first + 1, F.length("rest")).alias("rest")),
        F.struct("head", F.concat(F.substring("rest", F.length("rest") - last + 1, last), "tail").alias("tail"),
                 F.substring("rest", F.lit(1), F.length("rest") - last).alias("rest")))
    return entries.select("size", "n", F.inline(sides))


def _groups(words: DataFrame, group_words: int) -> DataFrame:
    """Groups of words that share all but ``rest``, such that every near pair is in some group."""
    length = F.length("word")
    # A word is the shorter of a pair, or as long as the other, under its own length; the longer one under one less.
    sizes = F.explode(F.array(length, length - 1)).alias("size")
    entries = _halves(words.select(sizes, "n", F.lit("").alias("head"), F.lit("").alias("tail"),
                                   F.col("word").alias("rest")).where("size > 0"))
    done = []
    while True:
        entries = stage(entries, "spelling-groups")
        # A single letter is left open at last, so a group then has no more words than there are letters, squared.
        large = entries.where(F.col("size") - F.length("head") - F.length("tail") > 1).groupBy(_KEY).count().where(
            F.col("count") > group_words).select(_KEY)
        if large.isEmpty():
            break
        done.append(entries.join(large, _KEY, "left_anti"))
        entries = _halves(entries.join(large, _KEY, "left_semi"))
    for part in done:
        entries = entries.unionByName(part)
    groups = entries.groupBy(_KEY).agg(F.collect_list(F.struct("rest", "n")).alias("words"))
    shorter = F.col("size") - F.length("head") - F.length("tail")
    return groups.where((F.size("words") > 1) & F.exists("words", lambda w: F.length(w["rest"]) == shorter))


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word``, ``near``, ``near_n`` for both directions of each near pair of ``words`` (distinct ``word``, its count ``n``)."""
    def compose(batches):
        for pdf in batches:
            found = []
            for size, head, tail, group in zip(pdf["size"], pdf["head"], pdf["tail"], pdf["words"]):
                n = {w["rest"]: w["n"] for w in group}
                shorter = size - len(head) - len(tail)
                for a, b in one_edit_pairs(sorted(n)):
                    if len(b) == shorter:  # two longer words are a pair of the next size
                        a_word, b_word = head + a + tail, head + b + tail
                        found += [(a_word, b_word, n[b]), (b_word, a_word, n[a])]
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])

    return _groups(words, group_words).mapInPandas(compose, "word string, near string, near_n long").distinct()


def group_spellings(words: DataFrame, times: int = 10, group_words: int = GROUP_WORDS) -> DataFrame:
    """The usual spelling of each of ``words`` (distinct, not NULL ``word``, its count ``n``).

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``. ``form`` is the near word of largest count, if it
    is ``times`` times as frequent; of equal ones the smallest in code-point order. ``root`` is where forms lead to.
    """
    words = stage(words.select("word", "n"), "spelling-words")
    best = F.struct((-F.col("near_n")).alias("less"), "near")
    near = near_words(words, group_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(best).alias("best"))
    taken = -F.col("best")["less"] >= times * F.col("n")
    out = stage(words.join(near, "word", "left").select(
        "word", F.when(taken, F.col("best")["near"]).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, -F.col("best")["less"]).alias("form_n")), "spelling-forms")
    roots = out.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow by ``times`` at each step, which bounds the steps; each round doubles those taken.
    most, steps = out.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0], 1
    while times ** steps <= most:
        roots = stage(roots, "spelling-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root"))
        steps *= 2
    return out.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(runs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Distinct ``word`` of at least ``shortest`` letters that occur ``least`` times or more, with their count ``n``."""
    return runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def letter_runs(text: Column, shortest: int) -> Column:
    """Runs of at least ``shortest`` letters in ``text``, A to Z lower-cased; NULL for NULL."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
