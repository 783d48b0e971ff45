"""Documents whose ids are NULL or name two different texts."""

from __future__ import annotations

from tillspark.llm import decontamination, mixture, near_duplicates

DOCS = "doc_id long, text string, source string, _row string"
PASSAGE = "one two three four five six seven eight nine ten"


def test_only_rows_with_a_passage_go(spark):
    docs = spark.createDataFrame([(1, "clean", "a", "x"), (1, f"see {PASSAGE}", "a", "y"), (None, PASSAGE, "a", "z"), (None, None, None, "w")], DOCS)
    benchmark = spark.createDataFrame([(7, PASSAGE)], "item_id long, text string")
    got = decontamination.remove_contaminated(docs, benchmark)
    assert got.columns == docs.columns and sorted(r["_row"] for r in got.collect()) == ["w", "x"]


def test_mixture_keeps_every_text_apart(spark):
    texts = [" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 3000), ("b", 20), ("c", 900), ("d", 1))]
    docs = spark.createDataFrame([(i, t, "s", t[0]) for i, t in zip((1, 1, None, None), texts)], DOCS)
    got = mixture.mixed_documents(docs).collect()  # one source is taken whole, once
    assert sorted((r["_row"], r["doc_id"], r["text"]) for r in got if r["doc_id"]) == [("a", 1, texts[0]), ("b", 1, texts[1])]
    assert sorted((r["_row"], r["text"]) for r in got if not r["doc_id"]) == [("c", texts[2]), ("d", texts[3])]


def test_near_copies_go_by_text_not_by_id(spark):
    copied, other, third = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    docs = spark.createDataFrame([(1, copied, "s", "first"), (2, copied + " end", "s", "copy"), (2, other, "s", "x"), (2, other, "s", "x"),
                                  (3, other + " end", "s", "copy of x"), (2, third, "s", "z"), (None, copied, None, "no id")], DOCS)
    got = near_duplicates.remove_near_duplicates(docs)
    rows = [r["_row"] for r in got.collect()]
    assert got.columns == docs.columns and len(rows) == 4
    assert set(rows) - {"x", "copy of x"} == {"first", "no id", "z"}
