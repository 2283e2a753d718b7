"""Language identification: held-out accuracy and odd rows."""

import random

from sparkclim.llm.language_id import fit, identify

WORDS = {"xa": ["the", "thing", "house", "with", "water", "and"], "xb": ["der", "straße", "und", "schön", "haus"],
         "xc": ["дом", "вода", "и", "это"]}  # made-up language codes
SCHEMA = "doc_id long, text string, lang string, score string"


def rows(n, seed):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choice(WORDS[lang]) for _ in range(rng.randrange(1, 50))).capitalize() + ".", lang, "s")
            for i, lang in enumerate(rng.choices(list(WORDS), [8, 1, 1], k=n))]


def test_held_out_accuracy_and_odd_rows(spark):
    odd = [(900, None, "xa", None), (901, "text", None, None), (902, "123 !", "xb", None)]
    model = fit(spark.createDataFrame(rows(400, 1) + odd, SCHEMA), per_language=100)
    assert sorted(set(model.languages)) == sorted(WORDS)
    tests = rows(300, 2)
    more = [(1000, None, None, None), (1001, "", None, None), (1002, "42 % ...", None, None), (1003, "漢字漢字漢字", None, None),
            (1004, "water house " * 150_000, None, None), (1004, "water house " * 150_000, None, None), (None, "und", None, None)]
    found = identify(spark.createDataFrame(tests + more, SCHEMA), model).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(tests) + len(more)
    assert sum(by_id[i].lang_pred == lang for i, _, lang, _ in tests) > 0.98 * len(tests)
    assert not any(by_id[i].rejected for i, *_ in tests)
    assert [(by_id[i].lang_pred, by_id[i].score, by_id[i].rejected) for i in (1000, 1001, 1002)] == [("und", 0.0, True)] * 3
    assert by_id[1003].lang_pred in WORDS and by_id[1003].rejected
    assert by_id[1004].lang_pred == "xa" and by_id[None].lang_pred == "xb"
    assert all(0 <= r.score <= 1 for r in found)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = fit(empty)
    assert identify(empty, model).count() == 0
    assert identify(spark.createDataFrame(rows(1, 1), SCHEMA), model).first().lang_pred == "und"
