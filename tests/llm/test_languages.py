import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm.languages import _best_paths, document_languages, label_languages, learn_languages

ENGLISH = "the water of the river was cold and they walked along its banks with the children".split()
GERMAN = "das wasser des flusses war kalt und sie gingen mit den kindern am ufer entlang".split()
RUSSIAN = "вода в реке была холодной и они шли вдоль берега".split()


def corpus(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words, k=40)), lang) for i, (lang, words) in enumerate([("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN)] * 20)]
    return spark.createDataFrame(rows + [(900, None, "en"), (901, "no label", None)], "doc_id long, text string, lang string")


def test_spans_of_mixed_text(spark):
    model = learn_languages(corpus(spark))
    assert model.languages == ["de", "en", "ru"]
    texts = [" ".join(ENGLISH + GERMAN * 2), " ".join(RUSSIAN) + "!", None, "", "12 %% --", "日本語 日本", "the kalt river", "the " * 20000]
    docs = spark.createDataFrame([(i, t, "zz", []) for i, t in enumerate(texts)], "doc_id long, text string, lang string, spans array<int>")
    out = {r["doc_id"]: (r["lang"], [tuple(s) for s in r["spans"]], r["score"]) for r in label_languages(docs, model).collect()}
    assert out[0][:2] == ("de", [(0, len(ENGLISH), "en"), (len(ENGLISH), 2 * len(GERMAN), "de")]) and 0.5 < out[0][2] < 1
    assert out[1] == ("ru", [(0, len(RUSSIAN), "ru")], 1.0)
    assert out[2] == out[3] == out[4] == ("und", [], 0.0)
    assert out[5][0] in model.languages
    assert out[6][1] == [(0, 3, "en")] and out[7][1] == [(0, 20000, "en")]


def test_without_training_rows(spark):
    empty = corpus(spark).limit(0)
    assert [r["lang"] for r in label_languages(corpus(spark), learn_languages(empty)).collect()] == ["und"] * 62
    assert label_languages(empty, learn_languages(corpus(spark))).collect() == []


def test_rare_languages_are_learned_from_many_rows(spark):
    rows = [(i, "the water of the river", "en") for i in range(5000)] + [(6000 + i, f"word{i}", f"rare {i % 8}") for i in range(24)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_rows=200)
    assert model.languages == ["en", *[f"rare {i}" for i in range(8)]]


def test_paths_equal_full_search():
    rng = np.random.default_rng(4)
    first = np.array([0, 5, 5, 11, 12])
    scores = rng.normal(0, 3, (12, 3))
    found = _best_paths(scores, first, 2.5)
    for a, b in zip(first[:-1], first[1:]):
        value = lambda path: sum(scores[a + i, s] for i, s in enumerate(path)) - 2.5 * sum(x != y for x, y in zip(path, path[1:]))
        if b > a:
            assert value(found[a:b]) == max(value(p) for p in itertools.product(range(3), repeat=b - a))


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL")
    right = document_languages(spark, folder).where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
