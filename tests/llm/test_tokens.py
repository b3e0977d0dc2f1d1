import os
import random
import zlib

import numpy as np
import pytest

from rivulet.llm.piece_counts import WORD_START, PieceAutomaton, count_tokens, load_pieces
from rivulet.llm.token_files import load_tokenizer, token_file_digests

# made up for the tests, with special strings, odd spaces and letters of several scripts
TEXTS = ["The quick  brown fox's tail.", None, "", " \n\t", "don't STOP<|endoftext|>now", "É́tude naïve pause 日本語 テスト", "a b　c 12345 ΑΣ ΑΣ. ", "x" * 3000,
         "\x00 \x1c \x85 odd", "### $$$ !!!", "👩‍👩‍👧 é ́x", "same same", "same same", "Straße İstanbul ǅ"]


def greedy(word, pieces):
    total, at = 0, 0
    while at < len(word):
        size = next((n for n in range(min(len(word) - at, 40), 0, -1) if word[at:at + n] in pieces), 0)
        total += 1 if size else len(word[at].encode())
        at += size or 1
    return total


@pytest.mark.parametrize("seed", range(3))
def test_automaton_equals_greedy_search(seed):
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("abcé", k=rng.randrange(1, 7))) for _ in range(60)}
    machine = PieceAutomaton(pieces)
    for _ in range(3000):
        word = "".join(rng.choices("abcé日", k=rng.randrange(0, 25)))
        assert machine.count(word) == greedy(word, pieces), word


def test_counts_of_documents(spark):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(i, t, 5) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    import re
    known = set(pieces)
    want = []
    for i, t, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        want.append((i, len(words), sum(greedy(WORD_START + w, known) for w in words)))
    assert sorted(map(tuple, count_tokens(docs, pieces).collect())) == sorted(want)
    assert count_tokens(docs.limit(0), pieces).collect() == []


def test_token_files_hold_the_ids_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(load_tokenizer())
    rows = [(i * 11 - 40, t, "x") for i, t in enumerate(TEXTS * 3)]
    want, start = [], 0
    for doc, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    assert sorted(map(tuple, token_file_digests(docs, load_tokenizer()).collect())) == want
    assert token_file_digests(docs.limit(0), load_tokenizer()).collect() == []


def test_documents_without_an_id_stay_out_of_the_files(spark):
    docs = spark.createDataFrame([(3, "a b"), (None, "c"), (1, "d")], "doc_id long, text string")
    rows = token_file_digests(docs, load_tokenizer()).collect()
    assert sorted((r.doc_id, r.start) for r in rows if r.doc_id) == [(1, 0), (3, 2)]
    assert [tuple(r) for r in rows if r.doc_id is None] == [(None,) * 4]
