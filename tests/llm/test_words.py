from rivulet.llm.words import WordMemory


def test_kept_words_are_bounded_by_number_and_size():
    memory = WordMemory(limit=100, limit_bytes=30_000)
    compute = lambda words: [word.upper() for word in words]
    for k in range(50):
        words = [b"%d-%d" % (k, i) for i in range(10)]
        assert memory.results(words, compute) == [word.upper() for word in words]
    assert len(memory) == 100
    # made up: text without spaces, where a line is one word
    memory = WordMemory(limit=100, limit_bytes=30_000)
    for k in range(50):
        assert memory.results([b"x" * 2000 + b"%d" % k], compute) == [b"X" * 2000 + b"%d" % k]
    assert sum(2 * len(word) + memory.ENTRY_BYTES for word in memory) <= 30_000
