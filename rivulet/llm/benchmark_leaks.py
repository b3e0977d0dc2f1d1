"""Search of documents for benchmark items, by fingerprints of item-sized windows.

A window as long as an item is laid wherever a document has a shingle of that item. Its SimHash is
looked up in several tables, one per block of bits, which return every item fingerprint within the
radius; those items are then compared with the window by weighted shingle similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.frames import map_arrow
from rivulet.llm.words import gram_hashes, gram_starts, split_words, text_chunks, word_hashes
from rivulet.sources.tables import read_table

BLOCKS, BLOCK_BITS = 4, 16
FILTER_BITS = 22


class ItemIndex(NamedTuple):
    """Items of one search: their shingles by hash, and their fingerprints by block of bits."""

    ids: np.ndarray
    lengths: np.ndarray  # words
    filter: np.ndarray  # which shingle hashes may occur, by their top bits
    keys: np.ndarray  # sorted shingle hashes, with the item and its first word there
    owners: np.ndarray
    places: np.ndarray
    bags: list[dict[int, int]]  # shingles with their number, per item
    prints: np.ndarray
    order: list[np.ndarray]  # per block, the items by the value of the block, and where each value begins
    begins: list[np.ndarray]
    near: np.ndarray  # bit changes within the radius of a block


def _window_grams(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of many windows one after another, and where each window's begin.

    A window of fewer words than ``size`` is one shingle.
    """
    counts = np.maximum(lengths - size + 1, 1)
    begin = np.cumsum(counts) - counts
    inner = np.arange(counts.sum()) - np.repeat(begin, counts)
    return gram_hashes(hashes, np.repeat(starts, counts) + inner, np.repeat(np.minimum(lengths, size), counts)), begin


def simhashes(grams: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of groups of shingles; a shingle weighs as often as it occurs."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    bits = np.unpackbits(grams.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.packbits(np.add.reduceat(bits, begin, axis=0) > 0, axis=1).view(np.uint64).ravel()


def build_index(ids: list[int], texts: list[str], size: int, radius: int) -> ItemIndex:
    """Index different, non-empty items."""
    column = pa.array(texts, pa.large_string())
    words = split_words(column, lower=True)
    hashes, lengths, starts = word_hashes(words), np.diff(words.first), words.first[:-1]
    grams, begin = _window_grams(hashes, starts, lengths, size)
    owner = np.repeat(np.arange(len(ids)), np.diff(np.append(begin, len(grams))))
    place = np.arange(len(grams)) - begin[owner]
    bags: list[dict[int, int]] = [{} for _ in ids]
    for i, gram in zip(owner.tolist(), grams.tolist()):
        bags[i][gram] = bags[i].get(gram, 0) + 1
    # a shingle that an item repeats is kept at its first place
    _, first = np.unique(np.stack([grams, owner.astype(np.uint64)]), axis=1, return_index=True)
    first = first[np.lexsort((place[first], grams[first]))]
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    prints = simhashes(grams, begin)
    values = prints.view(np.uint16).reshape(-1, BLOCKS)
    order = [np.argsort(values[:, b], kind="stable") for b in range(BLOCKS)]
    begins = [np.searchsorted(values[order[b], b], np.arange((1 << BLOCK_BITS) + 1)) for b in range(BLOCKS)]
    near = np.array([sum(1 << i for i in flips) for n in range(radius // BLOCKS + 1) for flips in combinations(range(BLOCK_BITS), n)], np.int64)
    return ItemIndex(np.array(ids), lengths, seen, grams[first], owner[first], place[first], bags, prints, order, begins, near)


def within_radius(index: ItemIndex, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (window, item) whose fingerprints differ in at most ``radius`` bits.

    Two fingerprints that close differ in at most ``radius // BLOCKS`` bits in one of the blocks.
    """
    pairs = [np.zeros(0, np.int64)]
    values = prints.view(np.uint16).reshape(-1, BLOCKS).astype(np.int64)
    for b in range(BLOCKS):
        asked = values[:, b, None] ^ index.near
        low, high = index.begins[b][asked], index.begins[b][asked + 1]
        window, which = np.nonzero(high > low)
        low, counts = low[window, which], (high - low)[window, which]
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        pairs.append(np.repeat(window, counts) * len(index.ids) + index.order[b][np.repeat(low, counts) + inner])
    window, item = np.divmod(np.unique(np.concatenate(pairs)), len(index.ids))
    close = np.bitwise_count(prints[window] ^ index.prints[item]) <= radius
    return window[close], item[close]


def _search(index: ItemIndex, texts: pa.Array, size: int, radius: int, similarity: float) -> Iterator[tuple[int, int, int, float]]:
    """(text, item, first word, similarity) of all windows that match an item."""
    words = split_words(texts, lower=True)
    hashes = word_hashes(words)
    for length in {size, *index.lengths[index.lengths < size].tolist()}:
        at, begin = gram_starts(words.first, length)
        grams = gram_hashes(hashes, at, length)
        hit = np.flatnonzero(index.filter[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        low, high = (np.searchsorted(index.keys, grams[hit], side=s) for s in ("left", "right"))
        counts = high - low
        row = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        text = np.repeat(np.searchsorted(begin, hit, side="right") - 1, counts)
        first, last = words.first[text], words.first[text + 1]
        wanted = index.lengths[index.owners[row]]
        start = np.maximum(np.minimum(np.repeat(at[hit], counts) - index.places[row], last - wanted), first)
        windows = np.unique(np.stack([text, start, np.minimum(wanted, last - start)]), axis=1)
        step = max(1, 200_000 // max(1, int(index.lengths.max())))
        for i in range(0, windows.shape[1], step):
            text, start, wanted = windows[:, i:i + step]
            inside, begin_of = _window_grams(hashes, start, wanted, size)
            ends = np.append(begin_of, len(inside))
            for window, item in zip(*within_radius(index, simhashes(inside, begin_of), radius)):
                found, counted = np.unique(inside[ends[window]:ends[window + 1]], return_counts=True)
                bag = index.bags[item]
                shared = sum(min(n, bag.get(gram, 0)) for gram, n in zip(found.tolist(), counted.tolist()))
                alike = shared / (int(counted.sum()) + sum(bag.values()) - shared)
                if alike >= similarity:
                    yield int(text[window]), int(item), int(start[window] - words.first[text[window]]), alike


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 5, similarity: float = 0.8, radius: int = 19, items_at_once: int = 20_000) -> DataFrame:
    """Find the benchmark items that documents contain, word for word or nearly so.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Case is ignored, and shingles have ``size`` words (shorter items are one shingle). The
    similarity of a window and an item is the weight of their common shingles over that of all,
    where a shingle weighs as often as it occurs. Returns one row per document and item found:
    ``doc_id``, ``item_id``, ``first_word`` and ``similarity`` of the best window. Equal items go by
    their smallest id; items and documents without words match nothing. Large benchmarks are
    searched in blocks of ``items_at_once`` items, each of which is broadcast.
    """
    distinct = items.where("item_id IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id")).where(r"text RLIKE '[^\\x20\\x09-\\x0D]'")
    blocks = max(1, -(-distinct.count() // items_at_once))
    found = None
    for block in range(blocks):
        rows = distinct.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id").collect()
        part = _find_block(docs, build_index([r["item_id"] for r in rows], [r["text"] for r in rows], size, radius) if rows else None, size, similarity, radius)
        found = part if found is None else found.unionByName(part)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.place")).alias("first_word"), "best.similarity")


def _find_block(docs: DataFrame, index: ItemIndex | None, size: int, similarity: float, radius: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, chunk in text_chunks(batch.column(1)) if shared.value else ():
                rows = list(_search(shared.value, chunk, size, radius, similarity))
                yield pa.record_batch({"doc_id": batch.column(0).take(pa.array([low + r[0] for r in rows], pa.int64())), "item_id": pa.array([int(shared.value.ids[r[1]]) for r in rows], pa.int64()),
                                       "first_word": pa.array([r[2] for r in rows], pa.int64()), "similarity": pa.array([r[3] for r in rows], pa.float64())})

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, item_id long, first_word long, similarity double")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of a data folder."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
