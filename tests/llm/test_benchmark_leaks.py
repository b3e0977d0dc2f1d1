import random
import re
from collections import Counter

import numpy as np

from rivulet.llm.benchmark_leaks import build_index, find_leaks, within_radius


def best_similarity(text, item):
    words, target = (re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in (text, item))
    bag = lambda w: Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()
    want, best = bag(target), 0
    for i in range(max(1, len(words) - len(target) + 1)):
        own = bag(words[i:i + len(target)])
        both = sum((own & want).values())
        best = max(best, both / max(1, sum((own | want).values())))
    return best


def test_finds_exact_and_edited_items_and_nothing_else(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 12, 30, 60]))), "x") for i in range(80)]
    items += [(90, None, "x"), (91, " ", "x"), (92, items[5][1], "x"), (None, "a b c", "x"), (93, "la " * 40, "x")]
    docs = []
    for i in range(300):
        text = rng.choices(words, k=rng.randrange(0, 200))
        if i % 3 == 0:
            passage = rng.choice(items[:80])[1].split()
            for _ in range(rng.randrange(0, 3)):
                passage[rng.randrange(len(passage))] = "edited"
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage
        docs.append((i, rng.choice([" ", "\n"]).join(text).upper() if i % 2 else " ".join(text), 0))
    docs += [(400, None, 0), (401, "", 0), (402, items[20][1], 0), (403, "la " * 300, 0)]
    out = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item_id int").repartition(3),
                                                                            spark.createDataFrame(items, "item_id long, text string, doc_id string"), items_at_once=50).collect()}
    want = {}
    for doc, text, _ in docs:
        for item, passage, _ in items:
            if item is not None and item != 92 and (passage or "").strip() and (alike := best_similarity(text, passage)) >= 0.8:
                want[doc, item] = alike
    assert out.keys() == want.keys() and len(want) > 40
    assert all(abs(out[k] - want[k]) < 1e-9 for k in want)


def test_tables_return_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(0)
    index = build_index(list(range(300)), [f"{i} a{i}" for i in range(300)], 5, 19)
    prints = index.prints[rng.integers(0, 300, 200)].copy()
    for i in range(200):
        for bit in rng.choice(64, rng.integers(0, 24), replace=False):
            prints[i] ^= np.uint64(1) << np.uint64(bit)
    want = np.argwhere(np.bitwise_count(prints[:, None] ^ index.prints[None]) <= 19)
    assert np.array_equal(np.stack(within_radius(index, prints, 19), axis=1), want)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_leaks(docs.limit(0), items).collect() == [] and find_leaks(docs, items.limit(0)).collect() == []
    assert find_leaks(docs, items).count() == 1
