"""Benchmark leaks: verbatim, with other values, and texts that only look alike. All texts are made up."""

import random

from sparkclim.llm.decontaminate import find_leaks

DOCS = "doc_id long, text string, item_id long, share string"
ITEMS = "item_id long, text string, doc_id string"

QUESTION = ("If Anna buys 12 apples for 3 dollars each and gives 5 apples to Peter, how many apples does Anna keep, "
            "and how much did Anna pay for the apples that Peter got in the end?")
OTHER = QUESTION.replace("Anna", "Maria").replace("Peter", "Jonas").replace("12", "1,250").replace("dollars", "euros")
MIXED = ("If Tom buys 12 apples for 3 dollars each and gives 5 apples to Eve, how many apples does Kim keep, "
         "and how much did Lee pay for the apples that Max got in the end?")


def filler(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["an", "er", "th", "lo", "ti", "of"]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_finds_copies_and_other_values_only(spark):
    texts = {
        1: f"{filler(300, 1)} {QUESTION} {filler(50, 2)}", 2: f"{filler(3000, 3)}\n{OTHER}\n{filler(9, 4)}", 3: MIXED, 4: filler(5000, 5),
        5: None, 6: "", 7: QUESTION[:70], 8: "1 2 3 4 5 6 7 8 9 10 " * 50, 9: QUESTION.replace("keep", "retain"), 10: QUESTION * 3, 11: "Rain in May",
    }
    rows = [(i, t, 5, "x") for i, t in texts.items()]
    items = [(70, QUESTION, "x"), (71, filler(40, 9), None), (72, None, None), (73, "Rain in May", None), (None, filler(20, 5), None)]
    found = find_leaks(spark.createDataFrame(rows + rows[:2] + [(None, QUESTION, 1, "")], DOCS), spark.createDataFrame(items + items[:1], ITEMS)).collect()
    assert {(r.doc_id, r.item_id): r.verbatim for r in found} == {(1, 70): True, (2, 70): False, (9, 70): True, (10, 70): True}
    assert len(found) == 4
    assert {r.doc_id: r.share for r in found}[1] == 1.0


def test_finds_parallel_phrases(spark):
    parallel = ("Tom has 3 red apples and Ann has 5 red apples and Joe has 8 red apples. "
                "How many red apples do they have in total?")
    series = "Which number comes next in the series 2 3 5 7 11 13 17"
    variant = parallel.replace("3", "4").replace("5", "9").replace("Tom", "Kim")
    docs = [(1, f"{filler(90, 1)} {parallel} {filler(50, 2)}", 5, "x"), (2, f"{filler(33, 3)} {series} {filler(9, 4)}", 5, "x"),
            (3, f"{variant} {parallel}", 5, "x"), (4, filler(200, 6), 5, "x")]
    items = [(1, parallel, "x"), (2, series, "x")]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found} == {(1, 1, True), (2, 2, True), (3, 1, True)}


def test_finds_copies_in_another_letter_case(spark):
    docs = [(1, f"{filler(90, 1)} {QUESTION.upper()} {filler(50, 2)}", 5, "x"), (2, QUESTION.lower(), 5, "x"), (3, MIXED.upper(), 5, "x")]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(70, QUESTION, "x")], ITEMS)).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found} == {(1, 70, True), (2, 70, True)}


def test_equal_numbers_need_not_stay_equal(spark):
    question = "Anna buys 4 apples and 4 pears at the market, then eats 4 apples on the way. How many apples does Anna still have?"
    copy = "Maria buys 6 apples and 9 pears at the market, then eats 2 apples on the way. How many apples does Maria still have?"
    found = find_leaks(spark.createDataFrame([(1, copy, 1, "")], DOCS), spark.createDataFrame([(7, question, "")], ITEMS)).collect()
    assert [(r.doc_id, r.item_id, r.verbatim) for r in found] == [(1, 7, False)]


def test_lists_of_names_and_numbers(spark):
    """Passages in which every word or none is capitalised don't match each other, and end soon."""
    names = " ".join(f"{a}{b}na" for a in "BCDFGHJKLMNPRST" for b in "aeiouyäöüáéíó")
    docs = [(1, names, 1, ""), (2, " ".join(reversed(names.split())), 1, ""), (3, " ".join(map(str, range(300))), 1, "")]
    items = [(1, names, ""), (2, " ".join(f"Word{i}" for i in range(200)), ""), (3, " ".join(map(str, range(7, 200))), "")]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 1)]


def test_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert find_leaks(no_docs, spark.createDataFrame([(1, QUESTION, "")], ITEMS)).count() == 0
    assert find_leaks(spark.createDataFrame([(1, QUESTION, 1, "")], DOCS), no_items).count() == 0
