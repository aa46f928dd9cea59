"""Language identification on made-up words of two alphabets of syllables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fxspark.llm.language import predict_language, train_languages

SYLLABLES = {"aa": ["ka", "mu", "ti", "ro", "né"], "bb": ["sch", "ung", "ber", "eit", "aß"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def _predictions(spark, rows, texts):
    model = train_languages(spark.createDataFrame(rows, "text string, lang string, score string").repartition(3))
    asked = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(2)
    found = asked.select("n", predict_language(model, F.col("text")).alias("p")).orderBy("n").collect()
    return [r["p"] for r in found]


def test_unseen_texts_and_mixtures(spark):
    rng = random.Random(1)
    rows = [(_text(rng, lang, 60), lang, None) for lang in SYLLABLES for _ in range(20)]
    rows += [(None, "aa", None), ("12", "aa", None), ("ka", None, None), ("", "bb", None)]
    both = [_text(rng, "bb", 120) + " " + _text(rng, "aa", 40)]
    found = _predictions(spark, rows, [_text(rng, "aa", 30), _text(rng, "bb", 3), *both, "né" * 100_000, None, "", " 12, 3!", "漢字"])
    assert [p["lang"] for p in found[:7]] == ["aa", "bb", "bb", "aa", "und", "und", "und"]
    assert found[7]["lang"] in SYLLABLES
    assert [p["languages"] for p in found[:3]] == [["aa"], ["bb"], ["bb", "aa"]]
    assert 0.6 < found[2]["score"] < 0.9 < found[0]["score"] <= 1
    assert [p["score"] for p in found[4:7]] == [0, 0, 0]


def test_nothing_learned(spark):
    assert [p["lang"] for p in _predictions(spark, [(None, "aa", None), ("ka", None, None)], ["ka", None])] == ["und", "und"]
