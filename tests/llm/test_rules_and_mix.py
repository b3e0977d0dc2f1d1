import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.source_mix import mix_sources, source_targets
from rivulet.llm.text_outliers import judge_texts, robust_distances, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}))


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a " * 8, "a " * 9, "x y z " * 40, "日本 é\n日本 é\n\n \n#*$ %&|<> ok", "same\nsame\r\nsame \nsame", "w " * 30000]
    texts += ["".join(rng.choice(["a", "b", "ü"]) + rng.choice([" ", " ", "\n", "\t  "]) for _ in range(rng.randrange(5, 300))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in text_statistics(docs).collect()}
    assert found == {i: counts(t) for i, t in enumerate(texts)}


def test_distances_ignore_planted_outliers(spark):
    rng = np.random.default_rng(1)
    good = rng.multivariate_normal([5, -2], [[1, 0.8], [0.8, 1]], 2000)
    bad = rng.normal([9, -9], 0.3, (300, 2))
    rows = [("g", i, float(x), float(y)) for i, (x, y) in enumerate(np.concatenate([good, bad]))]
    out = {r["i"]: r["distance"] for r in robust_distances(spark.createDataFrame(rows, "group string, i int, x double, y double"), {"x": 0.01, "y": 0.01}).collect()}
    exact = np.einsum("ij,jk,ik->i", good - [5, -2], np.linalg.inv([[1, 0.8], [0.8, 1]]), good - [5, -2])
    near = np.array([out[i] for i in range(2000)])
    assert np.corrcoef(near, exact)[0, 1] > 0.99 and 0.8 < np.median(near / exact) < 1.25
    assert min(out[i] for i in range(2000, 2300)) > 20


def test_verdicts(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n))
    rows = [(i, prose(rng.randrange(30, 300)), "en", None if i % 2 else "s") for i in range(400)]
    rows += [(1000, " ".join(w + "%%$$" for w in prose(80).split()), "en", "s"), (1001, "too short", None, None), (1002, None, None, "x"), (1003, prose(40), "zz", "rare"), (1004, (prose(9) + " ") * 9, "en", "s")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, kept int")
    out = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge_texts(docs).collect()}
    assert {out[i] for i in range(400)} == {(False, True)}
    assert out[1000] == (False, False) and out[1003] == (False, True)
    assert out[1001] == out[1002] == out[1004] == (True, False)
    assert judge_texts(docs.limit(0)).collect() == []


def test_small_sources_and_languages_are_judged(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n))
    noise = lambda: " ".join(w + "%%$$" for w in prose(80).split())
    rows = [(i, prose(100), "en", None) for i in range(200)] + [(200 + i, prose(100), "en", f"small {i % 3}") for i in range(30)]
    rows += [(300 + i, prose(100), None if i % 2 else "es", "s") for i in range(20)]
    rows += [(1000, noise(), "en", "small 1"), (1001, noise(), "es", "s"), (1002, noise(), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = judge_texts(docs).collect()
    assert len(out) == len(rows) and all(r["distance"] is not None for r in out)
    assert {r["doc_id"] for r in out if not r["kept"]} == {1000, 1001, 1002}
    few = judge_texts(docs.where("lang = 'es'")).collect()
    assert {r["doc_id"] for r in few if not r["kept"]} == {1001} and all(r["distance"] is not None for r in few)


def shared_out(sizes, most=3.0):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight, target = {s: i % 3 + 1 for i, s in enumerate(names)}, {}
    rest, free = float(sum(sizes.values())), list(names)
    while free:
        per = rest / sum(weight[s] for s in free)
        full = [s for s in free if per * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: per * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            rest -= target[s]
            free.remove(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 10, "c": 1, "Z": 5000, None: 3, "é": 0}, {"a": 7}, {None: 0, "b": 0}, {"a": 10, "b": 10, "c": 10}])
def test_targets_equal_repeated_sharing(spark, sizes):
    out = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: pytest.approx(r["target"]) for r in out} == shared_out(sizes)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "c", "d", None]), "w " * rng.randrange(0, 60), -1.0) for i in range(6000)] + [(7000, None, None, 0.0), (7001, "empty", None, 0.0), (None, "a", "x", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target double").repartition(3)
    out = mix_sources(docs).collect()
    assert len(out) == len(rows) and sorted(map(str, out)) == sorted(map(str, mix_sources(docs.repartition(5)).select(*out[0].__fields__).collect()))
    for source in {r[1] for r in rows}:
        own = [r for r in out if r["source"] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 60 and max(r["copies"] for r in own) <= 3
    assert mix_sources(docs.limit(0)).collect() == []


def test_repeated_rows_and_rows_without_an_id_are_judged(spark):
    rng = random.Random(2)
    # made up for the test: plain texts, and one full of symbols that comes three times, once without an id
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(3, 9)))
    rows = [(i, " ".join(word() for _ in range(60)), "xx", "s") for i in range(150)]
    odd = " ".join(word() + "#$%&" * 3 for _ in range(60))
    rows += [(900, odd, "xx", "s"), (900, odd, "xx", "s"), (None, odd, "xx", "s")]
    got = judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(got) == len(rows)
    assert [r.kept for r in got if r.doc_id in (900, None)] == [False] * 3
    assert sum(r.kept for r in got) >= 145


def test_mix_keeps_columns_of_any_name(spark):
    from corpus_pipeline import mix

    rows = [(i, f"word {i}", "ab"[i % 2], 1, 2, 3, 4, 5) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, limit int, odds int, size int, copies int, copy int")
    assert {tuple(r) for r in mix(spark, docs, "").collect()} <= set(rows)
    assert mix_sources(docs).where("limit = 1 AND odds = 2").count() == 40


def test_longer_documents_are_likelier_to_be_taken(spark):
    """Over many seeds each length is taken as often as its inclusion probability says, and targets are met."""
    sizes = [20, 200, 1000]
    rows = [(i, "ab"[i % 2], "w " * sizes[i % 3]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").cache()
    taken, runs = {}, 2
    for seed in range(runs):
        out = mix_sources(docs, seed=seed).groupBy("source", "size", "source_size", "target").agg(F.sum("copies").alias("copies"), F.count("*").alias("n")).collect()
        for source in "ab":
            own = [r for r in out if r.source == source]
            assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 1000
            for r in own:
                taken[source, r["size"]] = taken.get((source, r["size"]), 0) + r.copies / r.n / runs
    for source, r in {r.source: r for r in out}.items():
        times = r.target / r.source_size
        chance = times - int(times)
        length = {size: 1000 * size // (size + 500) for size in sizes}
        usual = sum(size * length[size] for size in sizes) / sum(sizes)
        for size in sizes:
            expected = int(times) + chance + chance * (1 - chance) * (length[size] - usual) / 1000
            assert abs(taken[source, size] - expected) < 0.05
        assert taken[source, 20] < taken[source, 1000]
