import random

import numpy as np

from quarry.llm.languages import UNKNOWN, fit_languages, identify_languages, mixture, ngrams

# Invented words for three made-up languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tuk"], "bb": ["sch", "er", "ung", "ä"], "cc": ["ción", "que", "el", "ñ"]}


def text(lang, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_shares_of_mixed_texts(spark):
    rng = random.Random(1)
    labelled = [(lang, text(lang, 200, rng)) for lang in SYLLABLES for _ in range(5)] + [(None, "kalomi " * 50), ("aa", None), ("dd", "12")]
    names, logs = fit_languages(spark.createDataFrame(labelled, "lang string, text string"))
    assert names == ["aa", "bb", "cc"]
    rows = [("aa", text("aa", 30, rng)), ("bb", text("BB".lower(), 30, rng).upper()), ("mix", text("aa", 60, rng) + " " + text("cc", 20, rng)),
            ("none", None), ("blank", ""), ("digits", "12 ½ -- 4"), ("emoji", "😀👍🏽 12 🇫🇷"), ("odd", "漢字 😀 ж"), ("high", "𐐷𠀀"), ("short", "ä")]
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "id string, text string, score int")
    found = {r["id"]: r for r in identify_languages(df, (names, logs)).collect()}
    assert found["aa"]["lang_pred"] == "aa" and found["aa"]["languages"] == {"aa": 1.0}
    assert found["bb"]["lang_pred"] == "bb" and found["short"]["lang_pred"] == "bb"
    assert set(found["mix"]["languages"]) == {"aa", "cc"} and abs(found["mix"]["score"] - 0.72) < 0.12
    without = ("none", "blank", "digits", "emoji")
    assert {k: (found[k]["lang_pred"], found[k]["score"]) for k in without} == dict.fromkeys(without, (UNKNOWN, 0.0))
    assert found["odd"]["lang_pred"] in names and found["high"]["lang_pred"] in names
    assert found["aa"].asDict().keys() == {"id", "text", "lang_pred", "score", "languages"}


def test_without_labels_or_rows(spark):
    model = fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert model[0] == []
    df = spark.createDataFrame([("abc",)], "text string")
    assert [r["lang_pred"] for r in identify_languages(df, model).collect()] == [UNKNOWN]
    assert identify_languages(df.where("false"), model).collect() == []


def test_mixture_takes_one_language_unless_another_pays():
    model = np.log(np.array([[0.7, 0.1, 0.1, 0.1], [0.1, 0.1, 0.1, 0.7]]))
    assert list(mixture(np.zeros(50, int), model)) == [0]
    assert list(mixture(np.array([0] * 300 + [3] * 200), model)) == [0, 1]


def test_ngrams_join_gaps():
    assert ngrams("a - b").tolist() == ngrams("A b!").tolist()


def test_held_out_accuracy(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    held = "crc32(cast(doc_id as string)) % 3 = 1"
    found = identify_languages(docs.where(held), fit_languages(docs.where(f"not {held}"))).where("lang is not null")
    right = found.selectExpr("avg(if(lang = lang_pred, 1, 0))").first()[0]
    print(right, found.where("lang != lang_pred").selectExpr("lang", "lang_pred", "score", "length(text)", "left(text, 60)").collect()[:8])
    assert right > 0.97
