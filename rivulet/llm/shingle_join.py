"""Exact Jaccard join of documents on word shingles, returned as groups of linked documents.

Sets are joined over inverted lists of their rarest shingles. Two relations between sets save most
of the work:

* lists are cut into blocks by set size, and the position of a shingle in a set tells the largest
  partner that set can still have, so a set visits only the blocks that can hold a partner;
* every list has one hub, and each set on the list is compared with it once. What the hub's answers
  already tell about a set (same group, or an overlap too small for any link) is not computed again.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import sketch
from rivulet.llm.components import connected_components
from rivulet.llm.frames import map_arrow, written
from rivulet.llm.words import gram_hashes, gram_starts, mix, split_words, text_chunks, word_hashes
from rivulet.sources.tables import read_table

MAX_ORDER_BITS = 26
SALT = np.uint64(0x5851F42D4C957F2D)
BLOCK_RATIO = 1.04
# texts and sets held at once by a task
CHUNK_BYTES, CHUNK_ROWS = 1 << 19, 1_000


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of some texts, and where each text's begin (one more at the end).

    Texts with fewer words than ``size`` have their whole word sequence as their one shingle.
    """
    words = split_words(texts, lower=True)
    counts = np.diff(words.first)
    first = words.first[:-1]
    starts, begin = gram_starts(words.first, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = word_hashes(words)
    whole = gram_hashes(hashes, first[short], counts[short])
    at = begin[short]
    return np.insert(gram_hashes(hashes, starts, size), at, whole), begin + np.searchsorted(short, np.arange(len(begin)))



def _sets(texts: pa.Array, size: int, levels: np.ndarray) -> Iterator[np.ndarray]:
    """Per text its different shingles, rarest first: 6 bits of frequency level above 58 of hash."""
    bits = len(levels).bit_length() - 1
    for _, chunk in text_chunks(texts, CHUNK_BYTES):
        hashes, begin = shingles(chunk, size)
        level = np.minimum(levels[(hashes >> np.uint64(64 - bits)).astype(np.int64)], 63).astype(np.uint64)
        keys = (level << np.uint64(58)) | (hashes >> np.uint64(6))
        for a, b in zip(begin[:-1], begin[1:]):
            yield np.unique(keys[a:b])


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), CHUNK_ROWS):
            yield batch.slice(low, CHUNK_ROWS)


def _list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _frequency_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur, by cells. Any order of shingles gives the same groups; one that
    tells rare from common shingles gives short lists, so the cells follow the size of the texts,
    up to a fixed number."""
    words = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / 6
    bits = min(MAX_ORDER_BITS, sketch.bits_for(words / 24))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes_of = lambda batch: (shingles(chunk, size)[0] for _, chunk in text_chunks(batch.column(0), CHUNK_BYTES))
        return sketch.partition_sketches(batches, hashes_of, bits)

    return sketch.count_levels(map_arrow(docs.select("text"), run, sketch.SCHEMA), bits)


def _signatures(docs: DataFrame, size: int, percent: int, levels) -> DataFrame:
    """Per document the size of its set, a 128-bit fingerprint of the set, and its rarest shingles."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = levels.value
        for batch in _parts(batches):
            counts, high, low, prefixes = [], [], [], []
            for keys in _sets(batch.column(1), size, table):
                n = len(keys)
                counts.append(n)
                high.append(np.bitwise_xor.reduce(mix(keys)) if n else np.uint64(0))
                low.append(np.add.reduce(mix(keys ^ SALT)) if n else np.uint64(0))
                prefixes.append(keys[:n - -(-percent * n // 100) + 1].copy() if n else keys)
            yield pa.record_batch({"doc_id": batch.column(0), "n": pa.array(counts, pa.int64()),
                                   "high": pa.array(np.array(high, np.uint64).view(np.int64)),
                                   "low": pa.array(np.array(low, np.uint64).view(np.int64)), "prefix": _list_array(prefixes)})

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, n long, high long, low long, prefix array<long>")


def _listed(sets: DataFrame, broadcast_bits) -> DataFrame:
    """Rows (key, doc, n, pos) of the rarest shingles that another set seems to share."""
    words = sets.agg(F.sum(F.size("prefix"))).first()[0] or 0
    bits = sketch.bits_for(words)
    values = lambda column: mix(column.flatten().to_numpy(zero_copy_only=False).view(np.uint64))

    def count(batches):
        return sketch.partition_sketches(batches, lambda b: iter([values(b.column(0))]), bits)

    shared = broadcast_bits(sketch.repeated_cells(map_arrow(sets.select("prefix"), count, sketch.SCHEMA), bits))

    def keep(batches):
        for batch in batches:
            keys, sizes = batch.column(2).flatten(), np.diff(batch.column(2).offsets.to_numpy())
            hit = np.flatnonzero(sketch.in_cells(shared.value, values(batch.column(2)), bits))
            row = np.repeat(np.arange(len(sizes)), sizes)[hit]
            pos = hit - (np.cumsum(sizes) - sizes)[row]
            yield pa.record_batch({"key": keys.take(pa.array(hit)), "doc": batch.column(0).take(pa.array(row)),
                                   "n": batch.column(1).take(pa.array(row)), "pos": pa.array(pos, pa.int64())})

    return map_arrow(sets.select("doc_id", "n", "prefix"), keep, "key long, doc long, n long, pos long")


def _overlaps(docs: DataFrame, pairs: DataFrame, size: int, levels) -> DataFrame:
    """Add ``overlap``, the number of shared shingles, to document pairs (a, b).

    Sets are built anew from the texts of the documents that occur in a pair.
    """
    bits = sketch.bits_for(0, least=24)
    spread = lambda column: mix(column.to_numpy(zero_copy_only=False).view(np.uint64))

    def count(batches):
        return sketch.partition_sketches(batches, lambda b: iter([spread(b.column(0))]), bits)

    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    wanted = docs.sparkSession.sparkContext.broadcast(sketch.present_cells(map_arrow(asked, count, sketch.SCHEMA), bits))

    def build(batches):
        for batch in _parts(batches):
            hit = pa.array(np.flatnonzero(sketch.in_cells(wanted.value, spread(batch.column(0)), bits)))
            batch = batch.take(hit)
            yield pa.record_batch({"doc": batch.column(0), "keys": _list_array(list(_sets(batch.column(1), size, levels.value)))})

    sets = written(map_arrow(docs.select("doc_id", "text"), build, "doc long, keys array<long>"), "sets")
    return (pairs.join(sets.select(F.col("doc").alias("a"), F.col("keys").alias("keys_a")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("keys").alias("keys_b")), "b")
            .withColumn("overlap", F.size(F.array_intersect("keys_a", "keys_b")).cast("long")).drop("keys_a", "keys_b"))


def linked_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` (unique, or null) and ``text``; other columns are ignored. A set holds
    the different runs of ``size`` lower-cased words of the whole text; shorter texts have their
    whole word sequence as one shingle, and texts without words (or null) have an empty set and
    stay alone. Returns per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    document reachable over links. No link between different sets is left out of the groups.
    Documents without an id can't be named in a link: they join no group, and their
    ``component_id`` is null.
    """
    spark = docs.sparkSession
    nameless, docs = docs.where("doc_id IS NULL"), docs.where("doc_id IS NOT NULL")
    share = spark.sparkContext.broadcast
    levels = share(_frequency_levels(docs, size))
    signed = written(_signatures(docs, size, percent, levels), "signatures")
    # equal sets form a class that its smallest document stands for
    classes = written(signed.where("n > 0").groupBy("high", "low").agg(F.min("doc_id").alias("doc_id")), "classes")
    listed = _listed(signed, share).join(classes.select(F.col("doc_id").alias("doc")), "doc", "leftsemi")

    # the largest set that an entry can still link to, from its position: the rest must overlap enough
    t = percent / 100
    reach = lambda n, pos: (1 + t) / t * (n - pos) - n + 1e-6
    hubs = listed.groupBy("key").agg(F.count("*").alias("length"), F.min(F.struct("pos", "doc", "n")).alias("hub")).where("length > 1")
    entries = written(listed.join(hubs, "key").select("key", "doc", "n", "pos", F.col("hub.doc").alias("hub"), F.col("hub.n").alias("hub_n"), F.col("hub.pos").alias("hub_pos")), "lists")
    fits = (F.col("hub_n") <= reach(F.col("n"), F.col("pos"))) & (F.col("n") <= reach(F.col("hub_n"), F.col("hub_pos")))
    stars = entries.where((F.col("doc") != F.col("hub")) & fits).select(F.col("hub").alias("a"), F.col("doc").alias("b"), F.col("hub_n").alias("n_a"), F.col("n").alias("n_b")).distinct()
    similar = F.expr(f"100 * overlap >= {percent} * (n_a + n_b - overlap)")
    answers = written(_overlaps(docs, written(stars, "stars"), size, levels), "answers")
    links = answers.where(similar).select("a", "b")
    groups = connected_components(links)

    # sets outside their hub's group may still link to another set of the list
    known = answers.select(F.col("a").alias("hub"), F.col("b").alias("doc"), F.col("overlap").alias("with_hub"))
    of = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    placed = written(entries.join(of("doc"), "doc", "left").join(of("hub"), "hub", "left").join(known, ["hub", "doc"], "left")
                     .withColumns({"group": F.coalesce("doc_group", "doc"), "hub_group": F.coalesce("hub_group", "hub"),
                                   "with_hub": F.when(F.col("doc") == F.col("hub"), F.col("n")).otherwise(F.col("with_hub"))})
                     .select("key", "doc", "n", "pos", "group", "hub_group", "with_hub"), "placed")
    block = lambda n: F.floor(F.log(n) / math.log(BLOCK_RATIO))
    apart = (placed.where(F.col("group") != F.col("hub_group")).select(*[F.col(c).alias(f"{c}_a") for c in ("doc", "n", "pos", "group", "with_hub")], "key",
             F.explode(F.sequence(block(F.col("n") * t - 1e-6), F.greatest(block(F.col("n") * t - 1e-6), block(F.least(F.col("n") / t + 1e-6, reach(F.col("n"), F.col("pos"))))))).alias("block")))
    others = placed.select(*[F.col(c).alias(f"{c}_b") for c in ("doc", "n", "pos", "group", "with_hub")], "key", block(F.col("n").cast("double")).alias("block"))
    # the overlap of two sets is at most what one shares with the hub and the other has besides
    most = F.least(F.col("with_hub_a") + F.col("n_b") - F.col("with_hub_b"), F.col("with_hub_b") + F.col("n_a") - F.col("with_hub_a"))
    possible = ((F.col("group_a") != F.col("group_b")) & (F.col("n_b") <= reach(F.col("n_a"), F.col("pos_a"))) & (F.col("n_a") <= reach(F.col("n_b"), F.col("pos_b")))
                & (F.coalesce(most, F.col("n_a")) * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))))
    rest = (apart.join(others, ["key", "block"]).where(possible)
            .select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b"),
                    F.when(F.col("doc_a") < F.col("doc_b"), F.col("n_a")).otherwise(F.col("n_b")).alias("n_a"),
                    F.when(F.col("doc_a") < F.col("doc_b"), F.col("n_b")).otherwise(F.col("n_a")).alias("n_b")).distinct())
    tested = answers.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = _overlaps(docs, written(rest.join(tested, ["a", "b"], "leftanti"), "rest"), size, levels).where(similar).select("a", "b")
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    named = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("high", "low", F.coalesce("component", "doc_id").alias("component_id"))
    alone = _signatures(nameless, size, percent, levels).select("doc_id", F.col("n").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    return (signed.select("doc_id", "n", "high", "low").join(named, ["high", "low"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")).unionByName(alone))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents (five-word shingles, similarity 0.8) of a data folder."""
    return linked_documents(read_table(spark, folder, "documents"))
