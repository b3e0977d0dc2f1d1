import os
import random

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm.quality_classifier import METADATA, _gathered, _surest, classify_quality, co_train, document_features, fit, score_documents


def test_learns_words_and_metadata(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    rows, labels = [], []
    for i in range(1500):
        bad = i % 3 == 0
        text = rng.choices(words, k=rng.randrange(20, 120)) + ["awful"] * (3 * bad)
        rng.shuffle(text)
        rows.append((i, " ".join(text), "en", "forum" if bad and i % 2 else "book", len(text), 0.5))
        if i % 5 < 3:
            labels.append((i, 1, int(bad)) if i % 2 else (i, int(not bad), 0))
    rows += [(9000, None, None, None, None, 0.5), (9001, "", "en", None, 0, 0.5), (9002, "awful " * 20000, "en", "book", -5, 0.5), (1, rows[1][1], "en", "book", 3, 0.5)]
    labels += [(2, None, 0), (None, 1, 0), (77777, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double").repartition(4)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    out = [(r["doc_id"], r["kept"]) for r in classify_quality(docs, labels).collect()]
    assert len(out) == len(rows)
    wrong = sum(kept == (doc % 3 == 0) for doc, kept in out if doc < 1500)
    assert wrong < 15 and (9002, False) in out
    carried = classify_quality(docs, labels, carry=docs.columns)
    assert carried.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "kept"] and carried.count() == len(rows)
    assert classify_quality(docs.limit(0), labels).collect() == []
    assert {r["kept"] for r in classify_quality(docs, labels.limit(0)).collect()} == {True}


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.expr("int(quality = 1 AND toxic = 0)").alias("good"))
    test = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    features = document_features(docs, METADATA, ["doc_id"])
    found = score_documents(features, co_train(features, labels.where(~test)), ["doc_id"]).join(labels.where(test), "doc_id")
    right = {r["good"]: r["right"] for r in found.groupBy("good").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("good")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.97 and right[0] > 0.85


def test_surest_of_all_unlabelled_documents(spark):
    """The chosen documents equal those of a plain ranking of all scores; copies count once."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["fine", "awful", "plain", "word", "more"], k=rng.randrange(1, 40))) for _ in range(150)]
    rows = [(i, texts[i % 150], "en", "ab"[i % 150 % 2], len(texts[i % 150])) for i in range(400)] + [(None, "fine", "en", "a", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int("awful" not in texts[i])) for i in range(60)], "doc_id long, good int")
    features = document_features(docs, METADATA, ["doc_id"])
    _, (text, meta) = _gathered(features.where("c0 < 60"), ["c0"])
    good = np.array([int("awful" not in texts[i]) for i in range(60)])
    models = [fit(text, good, 1 << 18), fit(meta, good, 1 << 12)]
    scales = [np.array([1.0, 0.0]), np.array([1.0, 0.2])]
    chosen = {(r["c0"], r["view"], r["good"]) for r in _surest(features, labels, models, scales, 0.6, 10).collect()}
    table, views = _gathered(features.where("c0 IS NOT NULL"), ["c0"])
    ids = table["c0"].to_pylist()
    logits = [np.round(m.score(v) * a + b, 6) for m, v, (a, b) in zip(models, views, scales)]
    first = {}
    for i, pair in zip(ids, zip(*logits)):
        if i >= 60:
            first.setdefault(pair, i)
    for view in range(2):
        for kind in (0, 1):
            trust = sorted((pair[view] * (1 if kind else -1) for pair in first), reverse=True)
            trust = [x for x in trust if x > np.log(0.6 / 0.4)][:10]
            own = {i for i, v, g in chosen if (v, g) == (view, kind)}
            assert own <= set(first.values())
            assert np.allclose(sorted((logits[view][ids.index(i)] * (1 if kind else -1) for i in own), reverse=True), trust, atol=2e-6)
