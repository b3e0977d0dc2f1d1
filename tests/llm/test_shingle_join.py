import random
import re

import pytest

from corpus_pipeline import keep_one_of_each_group
from rivulet.llm.components import connected_components
from rivulet.llm.shingle_join import linked_documents


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {(d, len(sets[d]), root(d)) for d in ids}


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        kind = rng.random()
        words[at:at + 1] = [] if kind < 0.2 else [f"new{rng.randrange(10 ** 6)}"] if kind < 0.8 else [words[at], "more"]
    return words


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    line = rng.choices(words, k=30)
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([3, 6, 20, 80, 200]))
        if rng.random() < 0.5:
            base += line
        for _ in range(rng.randrange(1, 22)):
            text = " ".join(edited(base, rng, rng.randrange(0, 1 + len(base) // 25)) if len(base) > 8 else base)
            rows.append((0, text.upper() if rng.random() < 0.1 else text))
    rows += [(0, None), (0, ""), (0, " \n\t"), (0, "one"), (0, "ONE "), (0, "É é"), (0, "é é"), (0, "a b c d"), (0, "b c d a"), (0, "long " * 5000)]
    rng.shuffle(rows)
    rows = [(i * 3 + 1, text) for i, (_, text) in enumerate(rows)]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, key string, n long").repartition(5)
    assert {tuple(r) for r in linked_documents(docs).collect()} == brute_force(rows)


def test_documents_without_an_id(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(4)]
    rows = [(10 * k + i, text + " end" * k) for k in range(2) for i, text in enumerate(texts[:3])]
    rows += [(None, texts[0]), (None, texts[3]), (None, texts[3] + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    out = sorted(map(tuple, linked_documents(docs).collect()), key=str)
    assert out == sorted([(10 * k + i, 56 + k, i) for k in range(2) for i in range(3)] + [(None, 56, None), (None, 56, None), (None, 57, None)], key=str)
    kept = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r["text"].removesuffix(" end") for r in kept) == texts and {0, 1, 2} < {r["doc_id"] for r in kept}


def test_empty_table(spark):
    assert linked_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 530)] + [(7, 7), (3, 900), (900, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 500 for i in range(500, 530)}, 3: 3, 900: 3}
