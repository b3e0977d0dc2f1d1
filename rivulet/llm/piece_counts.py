"""Token counts by greedy longest match, in time linear in the length of each word.

The vocabulary is a trie. Where a word leaves the trie, the node's failure link names the node to go
on from, and a number stored with the link says how many pieces are final by then; so no piece is
ever built and no character is read twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.frames import map_arrow
from rivulet.llm.words import WordMemory, distinct_words, split_words, text_chunks
from rivulet.sources.tables import read_table

WORD_START = "▁"


class PieceAutomaton:
    """Counts the pieces of greedy longest-match splitting.

    ``pieces`` are plain strings; those that begin a word start with ``WORD_START``. A character
    that is no piece of its own counts as one piece for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: Iterable[str]):
        known = {p for p in pieces if p}
        cost = {c: 1 if c in known else len(c.encode("utf-8", "surrogatepass")) for p in known for c in p}
        self.next: list[dict[str, int]] = [{}]
        final = {}
        for piece in sorted(known | set(cost)):
            node = 0
            for c in piece:
                node = self.next[node].setdefault(c, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            final[node] = cost.get(piece, 1)
        # per node: where matching goes on after a miss, the pieces final by then, and those left at a word's end
        self.link, self.popped, self.rest = [0] * len(self.next), [0] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for node in level:
                for c, child in self.next[node].items():
                    below.append(child)
                    if child in final:
                        self.popped[child] = self.rest[child] = final[child]
                        continue
                    at, count = self.link[node], self.popped[node]
                    while c not in self.next[at]:
                        count += self.popped[at]
                        at = self.link[at]
                    self.link[child], self.popped[child] = self.next[at][c], count
                    self.rest[child] = count + self.rest[self.link[child]]
            level = below

    def count(self, word: str) -> int:
        node, total = 0, 0
        following, link, popped = self.next, self.link, self.popped
        for c in word:
            while (ahead := following[node].get(c)) is None and node:
                total += popped[node]
                node = link[node]
            if ahead is None:
                total += len(c.encode("utf-8", "surrogatepass"))
            else:
                node = ahead
        return total + self.rest[node]


def load_pieces(path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Count the words and the greedy longest-match pieces of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are split at ASCII white
    space and begin with the word-start mark. Returns ``doc_id``, ``n_words`` and ``n_tokens``, both
    0 for null and blank texts. Repeated rows are counted each.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(PieceAutomaton(pieces))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, machine = WordMemory(), automaton.value
        compute = lambda new: [machine.count(WORD_START + word.decode("utf-8", "replace")) for word in new]
        for batch in batches:
            for low, chunk in text_chunks(batch.column(1)):
                words = split_words(chunk)
                found, place = distinct_words(words)
                sums = np.concatenate([[0], np.cumsum(np.array(memory.results(found, compute), np.int64)[place])])
                yield pa.record_batch({"doc_id": batch.column(0)[low:low + len(chunk)], "n_words": pa.array(np.diff(words.first), pa.int64()),
                                       "n_tokens": pa.array(np.diff(sums[words.first]), pa.int64())})

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents of a data folder.

    ``vocabulary`` is a sentencepiece model file; by default the one in the folder TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), load_pieces(path))
