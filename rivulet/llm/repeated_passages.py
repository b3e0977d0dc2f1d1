"""Removal of word windows that an earlier document already holds.

Most windows of a corpus occur once. Merged count-min sketches find those that may repeat, never
missing one, and only these are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import sketch
from rivulet.llm.frames import map_arrow, written
from rivulet.llm.words import SPACE, gram_hashes, gram_starts, mix, split_words, text_chunks, word_hashes
from rivulet.sources.tables import read_table

DOCUMENT_BITS = 24


def _spread(column: pa.Array) -> np.ndarray:
    return mix(column.to_numpy(zero_copy_only=False).view(np.uint64))


def document_filter(ids: DataFrame):
    """A broadcast bitmap that holds every id of a one-column table (and, by chance, a few others)."""
    def count(batches):
        return sketch.partition_sketches(batches, lambda b: iter([_spread(b.column(0))]), DOCUMENT_BITS)

    return ids.sparkSession.sparkContext.broadcast(sketch.present_cells(map_arrow(ids, count, sketch.SCHEMA), DOCUMENT_BITS))


def _chosen(batch: pa.RecordBatch, documents, inside: bool = True) -> pa.RecordBatch:
    hit = sketch.in_cells(documents.value, _spread(batch.column(0)), DOCUMENT_BITS)
    return batch.filter(pa.array(hit == inside))


def _windows(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of all windows by runs of texts, with the position of the first text and the bounds."""
    for low, chunk in text_chunks(texts):
        words = split_words(chunk)
        starts, begin = gram_starts(words.first, size)
        yield low, gram_hashes(word_hashes(words), starts, size), begin


def _without(texts: pa.Array, removed: list[np.ndarray | None], size: int) -> Iterator[tuple[int, int, bytes]]:
    """Per text: its words, how many of them the removed windows cover, and the rest as a text."""
    for low, chunk in text_chunks(texts):
        words = split_words(chunk)
        starts, begin = gram_starts(words.first, size)
        hashes = gram_hashes(word_hashes(words), starts, size).view(np.int64)
        cover = np.zeros(len(words.start) + size + 1, dtype=np.int32)
        for i in range(len(chunk)):
            if removed[low + i] is not None:
                hit = starts[begin[i]:begin[i + 1]][np.isin(hashes[begin[i]:begin[i + 1]], removed[low + i])]
                cover[hit] += 1
                cover[hit + size] -= 1
        kept = np.cumsum(cover)[:len(words.start)] == 0
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        offsets = offsets - offsets[0]
        # each kept word with the one separator behind it, where its text goes on
        ends = np.minimum(words.end + 1, np.repeat(offsets[1:], np.diff(words.first)))[kept]
        edge = np.zeros(len(words.data) + 1, dtype=np.int8)
        edge[words.start[kept]] += 1
        edge[ends] -= 1
        inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
        data = np.where(SPACE[words.data], np.uint8(0x20), words.data)
        for i in range(len(chunk)):
            own, a, b = kept[words.first[i]:words.first[i + 1]], offsets[i], offsets[i + 1]
            yield len(own), len(own) - int(own.sum()), data[a:b][inside[a:b]].tobytes().rstrip(b" ")


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Remove every word inside a window of ``size`` words that also starts in an earlier document.

    ``docs`` has ``doc_id`` (unique, or null) and ``text``; other columns are ignored. Windows are
    judged on the texts as given, not on what is left of them; repeats within one document stay.
    Returns per document ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined
    by one space. Null and blank texts have no words and give an empty text. Documents without an id
    have no place in the order: they are neither earlier nor later than others and lose no words.
    """
    spark = docs.sparkSession
    nameless, texts = (docs.where(f"doc_id IS {state}").select("doc_id", "text") for state in ("NULL", "NOT NULL"))
    # of equal texts only the earliest needs a look: all windows of the others start there as well
    marks = written(texts.select("doc_id", F.xxhash64("text").alias("high"), F.xxhash64("text", F.lit("low")).alias("low"), F.octet_length("text").alias("bytes")), "marks")
    earliest = marks.where(f"bytes > {2 * size - 2}").groupBy("high", "low", "bytes").agg(F.min("doc_id").alias("doc_id"))
    earliest = written(earliest, "earliest")
    firsts = document_filter(earliest.select("doc_id"))
    bits = sketch.bits_for((earliest.agg(F.sum("bytes")).first()[0] or 0) / 6)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes_of = lambda batch: (hashes for _, hashes, _ in _windows(_chosen(batch, firsts).column(1), size))
        return sketch.partition_sketches(batches, hashes_of, bits)

    repeated = spark.sparkContext.broadcast(sketch.repeated_cells(map_arrow(texts, count, sketch.SCHEMA), bits))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _chosen(batch, firsts)
            ids = batch.column(0).to_numpy()
            for low, hashes, begin in _windows(batch.column(1), size):
                hit = np.flatnonzero(sketch.in_cells(repeated.value, hashes, bits))
                row = np.searchsorted(begin, hit, side="right") - 1
                yield pa.record_batch({"window": pa.array(hashes[hit].view(np.int64)), "doc_id": pa.array(ids[low + row])})

    windows = map_arrow(texts, keep, "window long, doc_id long")
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    later = windows.join(owners, "window").where("doc_id > owner")
    found = written(later.groupBy("doc_id").agg(F.collect_set("window").alias("windows")), "found")
    copies = marks.join(earliest.withColumnRenamed("doc_id", "owner"), ["high", "low", "bytes"]).where("doc_id > owner").select("doc_id")
    changed = found.withColumn("copy", F.lit(False)).unionByName(
        copies.select("doc_id", F.lit(None).cast("array<long>").alias("windows"), F.lit(True).alias("copy")))
    changed = written(changed.groupBy("doc_id").agg(F.first("windows", ignorenulls=True).alias("windows"), F.max("copy").alias("copy")), "changed")
    touched = document_filter(changed.select("doc_id"))

    def result(ids: pa.Array, column: pa.Array, removed: list) -> pa.RecordBatch:
        rows = list(_without(column, removed, size))
        return pa.record_batch({"doc_id": ids, "n_words": pa.array([r[0] for r in rows], pa.int64()), "n_removed": pa.array([r[1] for r in rows], pa.int64()),
                                "text": pa.array([r[2] for r in rows], pa.binary()).cast(pa.string())})

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _chosen(batch, touched, inside=False)
            yield result(batch.column(0), batch.column(1), [None] * len(batch))

    def unplaced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield result(batch.column(0), batch.column(1), [None] * len(batch))

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _chosen(batch, touched)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, copy = batch.column(2), batch.column(3).to_pylist()
            removed = [None if not windows[i].is_valid else windows[i].values.to_numpy() for i in range(len(batch))]
            for low, chunk in text_chunks(batch.column(1)):
                for i in range(len(chunk)):
                    if copy[low + i]:
                        removed[low + i] = next(_windows(chunk[i:i + 1], size))[1].view(np.int64)
            yield result(batch.column(0), batch.column(1), removed)

    schema = "doc_id long, n_words long, n_removed long, text string"
    partly = map_arrow(texts, select, "doc_id long, text string").join(changed, "doc_id", "left")
    return map_arrow(texts, whole, schema).unionByName(map_arrow(partly, cut, schema)).unionByName(map_arrow(nameless, unplaced, schema))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a data folder: words, removed words, and the SHA-256 of the kept text."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
