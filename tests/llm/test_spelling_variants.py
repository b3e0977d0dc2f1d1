import random
import re
from collections import Counter

import pytest

from rivulet.llm.spelling_variants import near_words, spelling_variants


def near(a, b):
    """One inserted, deleted or replaced character makes two different words equal."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def variants_by_hand(counts):
    """All pairs by plain loops."""
    form, rows = {}, []
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        rows.append((word, n, len(others)))
    def root(word):
        return root(form[word]) if form[word] else word
    return sorted((w, form[w], root(w), n, k, counts.get(form[w])) for w, n, k in rows)


@pytest.mark.parametrize("large_set", [20_000, 3])
def test_near_words_equal_all_pairs(spark, monkeypatch, large_set):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randrange(5, 10))): rng.randrange(3, 40) for _ in range(500)}
    words |= {"a" * k: k for k in range(5, 40)} | {"aaaaabbbbb"[:k] + "x" + "aaaaabbbbb"[k:]: 4 for k in range(11)}
    got = near_words(spark.createDataFrame(list(words.items()), "word string, n long").repartition(3), large_set)
    want = []
    for word in words:
        others = sorted((-words[w], w) for w in words if near(w, word))
        if others:
            want.append((word, len(others), others[0][1], -others[0][0]))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_documents(spark):
    rng = random.Random(6)
    # made up for the test: words with planted slips, odd letters, empty and long texts, repeated rows
    stems = ["colour", "Straße", "wiederum", "ÀÉÎõü", "station", "stationen", "x" * 700]
    texts = [None, "", " 12 ! ", "abc dé"]
    for _ in range(120):
        word = rng.choice(stems)
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "e", word[at] * 2]) + word[at + 1:]
        texts += [f"{word}, {word.upper() if word.isascii() else word} 7{word}_{rng.choice(stems)}"] * rng.randrange(1, 9)
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    docs = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == variants_by_hand(counts)
    assert spelling_variants(docs.limit(0)).collect() == []
