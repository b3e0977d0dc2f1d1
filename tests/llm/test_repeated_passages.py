import random
import re

import pytest

from rivulet.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, size):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - size + 1):
            first.setdefault(tuple(words[d][i:i + size]), d)
    out = set()
    for d, own in words.items():
        gone = {j for i in range(len(own) - size + 1) if first[tuple(own[i:i + size])] < d for j in range(i, i + size)}
        out.add((d, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return out


@pytest.mark.parametrize("seed", [3, 4])
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    words = ["a", "Bé", "ccc", "日本", "x" * 40, "-", "Z"]
    passages = [" ".join(rng.choices(words, k=rng.choice([12, 13, 14, 60]))) for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randrange(0, 30))) for _ in range(rng.randrange(0, 6))]
        texts.append(rng.choice(["\n", "  ", "\t \r\n"]).join(parts) + rng.choice(["", " ", "\n"]))
    texts += texts[:15] + [None, None, "", " ", "a " * 12, "a " * 13, "a " * 13, "word " * 20000]
    rng.shuffle(texts)
    rows = [(i * 7 - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(0, d, t, "w") for d, t in rows], "owner int, doc_id long, text string, window string").repartition(4)
    assert {tuple(r) for r in remove_repeated_passages(docs).collect()} == brute_force(rows, 13)


def test_documents_without_an_id(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(5, "a " + passage), (7, passage + " b"), (None, passage), (None, None), (9, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    out = sorted(map(tuple, remove_repeated_passages(docs).collect()), key=str)
    assert out == sorted([(5, 21, 0, "a " + passage), (7, 21, 20, "b"), (9, 20, 20, ""), (None, 20, 0, passage), (None, 0, 0, "")], key=str)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
