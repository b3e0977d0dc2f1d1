"""Token ids of a corpus as flat binary files that a training job can memory-map.

A data set is a folder of pairs of files, in document order:

* ``NAME.ids``: the token ids of the documents one after another, little-endian unsigned integers of
  2 bytes if the vocabulary allows, else 4;
* ``NAME.index``: little-endian 64-bit integers: the document ids, then the position in the file at
  which each document begins, and the end of the last.

The manifest table names the files, with the number of ids before each, so ids can be addressed
across the whole data set.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.frames import map_arrow, written
from rivulet.llm.words import WordMemory, distinct_words, split_words, text_chunks
from rivulet.session import scratch_path
from rivulet.sources.tables import read_table

READ_ROWS = 5_000
# what a worker holds: text encoded at once, and words whose ids it keeps
CHUNK_BYTES, KEPT_WORDS = 1 << 19, 400_000


def _encode(texts: pa.Array, tokenizer, memory: WordMemory, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of some texts, each followed by ``end_id``, and the number of ids of each text.

    The tokenizer splits at white space, and between letters and punctuation, before it forms
    tokens. So every different word is encoded once and its ids are copied to where it occurs.
    """
    words = split_words(texts, marks=True)
    found, place = distinct_words(words)
    compute = lambda new: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast([w.decode("utf-8") for w in new], add_special_tokens=False)]
    ids = memory.results(found, compute)
    sizes = np.array([len(x) for x in ids], np.int64) // 4
    flat, begin = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
    counts = sizes[place]
    ends = np.concatenate([[0], np.cumsum(counts)])
    out = flat[np.repeat(begin[place] - ends[:-1], counts) + np.arange(ends[-1])]
    return np.insert(out, ends[words.first[1:]], end_id), np.diff(ends[words.first]) + 1


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> tuple:
    """A tokenizer and the words it has encoded, kept by a worker from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json), WordMemory(KEPT_WORDS)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 1) -> DataFrame:
    """Encode every whole text and write the ids in ascending ``doc_id`` order below ``folder``.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty); other columns are ignored. Documents
    without an id could not be found again, so they are left out. ``folder`` is a path or URI that the driver and all executors share. A repeated or
    lost task writes files under a new name, and only those of the task that counted are listed.
    Returns the manifest: ``part``, ``file``, ``width`` (bytes per id), ``n_docs``, ``n_ids`` and
    ``start``, the ids in all files before. An empty table gives an empty manifest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, memory = _encoder(shared.value)
        width = 2 if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        names, sizes, stream = [], [np.zeros(1, np.int64)], None
        for batch in batches:
            for low, chunk in text_chunks(batch.column(1), CHUNK_BYTES):
                if stream is None:
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(f"{root}/{name}.ids")
                ids, counts = _encode(chunk, tokenizer, memory, end_id)
                stream.write(ids.astype(f"<u{width}").tobytes())
                names.append(batch.column(0)[low:low + len(chunk)].to_numpy())
                sizes.append(counts)
        if stream is None:
            return
        stream.close()
        names, offsets = np.concatenate(names), np.cumsum(np.concatenate(sizes))
        with store.open_output_stream(f"{root}/{name}.index") as out:
            out.write(names.astype("<i8").tobytes() + offsets.astype("<i8").tobytes())
        yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [f"{folder}/{name}"], "width": pa.array([width], pa.int32()),
                               "n_docs": pa.array([len(names)], pa.int64()), "n_ids": pa.array([offsets[-1]], pa.int64())})

    ordered = docs.where("doc_id IS NOT NULL").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = written(map_arrow(ordered, write, "part int, file string, width int, n_docs long, n_ids long"), "manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def open_token_file(file: str, width: int, n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their offsets and all token ids of one file pair; mapped into memory where the store is local."""
    store, path = fs.FileSystem.from_uri(file)

    def load(suffix: str, kind: str) -> np.ndarray:
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path + suffix, dtype=kind, mode="r")
        with store.open_input_file(path + suffix) as source:
            return np.frombuffer(source.read_buffer(), dtype=kind)

    index = load(".index", "<i8")
    return index[:n_docs], index[n_docs:], load(".ids", f"<u{width}")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the listed files: per document ``doc_id``, ``start`` in the whole data set, and ``ids``."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names, offsets, ids = open_token_file(row["file"], row["width"], row["n_docs"])
                for low in range(0, len(names), READ_ROWS):
                    part = offsets[low:low + READ_ROWS + 1]
                    lists = pa.LargeListArray.from_arrays(pa.array(part - part[0]), pa.array(ids[part[0]:part[-1]].astype(np.int32)))
                    yield pa.record_batch({"doc_id": pa.array(names[low:low + READ_ROWS]), "start": pa.array(part[:-1] + row["start"]), "ids": lists.cast(pa.list_(pa.int32()))})

    # a number of partitions keeps adaptive execution from reading all files in one task, as their list is tiny
    return map_arrow(manifest.repartition(max(manifest.count(), 1)), read, "doc_id long, start long, ids array<int>")


def token_file_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Write a token data set to the shared scratch folder and describe each document from its files.

    Returns ``doc_id``, ``start``, ``n_tokens`` (with the end id) and ``ids_crc32``, the CRC-32 of
    the ids as little-endian unsigned 32-bit integers. They are null for documents without an id.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [x.values.to_numpy() for x in batch.column(2)]
            yield pa.record_batch({"doc_id": batch.column(0), "start": batch.column(1), "n_tokens": pa.array([len(x) for x in lists], pa.int64()),
                                   "ids_crc32": pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in lists], pa.int64())})

    manifest = write_token_files(docs, scratch_path(docs.sparkSession, "tokens"), tokenizer_json)
    digests = map_arrow(read_token_files(manifest), digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
    nothing = [F.lit(None).cast("long").alias(name) for name in digests.columns]
    return digests.unionByName(docs.where("doc_id IS NULL").select(nothing))


def load_tokenizer(path: str | None = None) -> str:
    """A tokenizer definition; by default that of ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        return source.read()


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents of a data folder, described per document."""
    return token_file_digests(read_table(spark, folder, "documents"), load_tokenizer())
