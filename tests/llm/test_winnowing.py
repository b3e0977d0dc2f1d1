import random

import pytest

from rivulet.llm import winnowing
from rivulet.llm.winnowing import compare_texts, likeness, pack, unpack, winnow

# made up for the tests, with odd letters, ties and short texts
TEXTS = ["", "a", "a" * 300, "ab" * 90, "short text", "日本語テキスト" * 9, "👩‍👩‍👧 é ́x \x00" * 12, "The quick brown fox jumps over the lazy dog. " * 3]


def chosen_by_hand(text, gram, window):
    """Each window's smallest hash, the last among equals, by plain loops over hashes of the runs."""
    gram = min(gram, len(text))
    runs = [winnow(text[i:i + gram], gram, 1)[1][0] for i in range(len(text) - gram + 1)] if text else []
    window = min(window, len(runs))
    return sorted({min(range(i, i + window), key=lambda j: (runs[j], -j)) for i in range(len(runs) - window + 1)} if runs else [])


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_places_are_those_of_the_definition(monkeypatch, block):
    monkeypatch.setattr(winnowing, "BLOCK", block)
    rng = random.Random(3)
    for text in TEXTS + ["".join(rng.choices("abc ", k=rng.randrange(1, 400))) for _ in range(40)]:
        for gram, window in ((16, 32), (3, 4), (1, 1)):
            places, hashes = winnow(text, gram, window)
            assert places.tolist() == chosen_by_hand(text, gram, window)
            again = unpack(pack(places, hashes))
            assert again[0].tolist() == places.tolist() and again[1].tolist() == hashes.tolist()


def test_shared_passages_are_always_found():
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz é"
    some = lambda k: "".join(rng.choices(letters, k=k))
    for _ in range(300):
        passage, before, other = some(47), some(rng.randrange(90)), some(rng.randrange(90))
        a, b = winnow(before + passage + some(60)), winnow(other + passage + some(70))
        found = {(h, p - len(before)) for p, h in zip(a[0], a[1])} & {(h, p - len(other)) for p, h in zip(b[0], b[1])}
        assert any(0 <= place <= 31 for _, place in found)


def test_columns_of_texts(spark):
    rows = [(i, t, t[:len(t) * 3 // 4], None if i == 3 else t) for i, t in enumerate(TEXTS)] + [(99, None, "", "new")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, part string, same string")
    got = {r.doc_id: r for r in compare_texts(frame, "text", ["part", "same"]).collect()}
    mark = lambda text: pack(*winnow(text or ""))
    for i, text, part, same in rows:
        assert (got[i].fingerprint, got[i].part_fingerprint, got[i].near_part) == (mark(text), mark(part), likeness(mark(text), mark(part)))
        assert got[i].near_same == {3: None, 99: 0}.get(i, 1)
    assert compare_texts(frame.limit(0), "text", []).collect() == []
