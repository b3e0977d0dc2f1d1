import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from rivulet.llm.target_sample import draw_toward

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(text)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def drawn_by_hand(docs, target, longest):
    """The definition, with plain loops; returns rows as (doc_id, n_features, weight, score, rank)."""
    corpus, wanted = Counter(), Counter()
    for text in docs.values():
        corpus.update(features(text, longest)[1])
    for text in target:
        wanted.update(features(text, longest)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((corpus[b] + 1) * (t + 50)))) for b in range(50)]
    rows, fit = {}, []
    for doc, text in docs.items():
        n_words, found = features(text, longest)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows[doc] = [doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if n_words >= 4:
            fit.append(doc)
    fit.sort(key=lambda d: (-rows[d][3], -math.inf if d is None else d))
    for rank, doc in enumerate(fit[:30 * len(fit) // 100], 1):
        rows[doc][4] = rank
    return sorted(map(tuple, rows.values()), key=str)


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_the_definition(spark, longest):
    # made up for the test: two kinds of words, odd letters, empty and short texts, a text without an id
    docs = {i: " ".join(f"{'Abc' if i % 3 else 'éñ日'}{(i * k) % 17}" for k in range(i % 40)) for i in range(-50, 400)}
    docs |= {900: None, 901: "", 902: " \n!?", 903: "word " * 5000, None: "abc1 abc2 abc3 abc4 abc5"}
    target = ["abc1 ABC2, abc3", None, "", "abc5-abc6"]
    rows = spark.createDataFrame([(d, t, 1, 2) for d, t in docs.items()], "doc_id long, text string, rank int, score int").repartition(3)
    got = draw_toward(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, least_words=4, longest=longest, buckets=50)
    assert sorted(map(tuple, got.collect()), key=str) == drawn_by_hand(docs, target, longest)


def test_repeated_rows_and_empty_tables(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    same = spark.createDataFrame([(7, "a b c")] * 40 + [(None, "a b c")], "doc_id long, text string")
    ranks = [r.rank for r in draw_toward(same, target, percent=50, least_words=1).collect()]
    assert len(ranks) == 41 and sorted(r for r in ranks if r) == list(range(1, 21))
    assert draw_toward(same.limit(0), target).collect() == []
    assert draw_toward(same, target.limit(0), percent=50, least_words=1).where("rank > 0").count() == 20
