"""Document quality by co-training: one classifier reads the text, the other the document's metadata.

In each round both score all documents without a label, and the ones that a classifier is surest of
join the training rows of the other. At the end each classifier's scores are calibrated on labelled rows
that neither has learned from, and the two calibrated views are combined.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.frames import map_arrow, written
from rivulet.llm.words import WordMemory, distinct_words, mix, split_words, text_chunks
from rivulet.session import ship_package
from rivulet.sources.tables import read_table

WORD_BITS = 18
# words whose cells a worker keeps
KEPT_WORDS = 200_000
METADATA_BITS = 12
SHAPES = 8
# text that a worker turns into features at once
CHUNK_BYTES = 1 << 19


class Features(NamedTuple):
    """Rows of features: the cells that a row has, and a few measures."""

    begin: np.ndarray
    cells: np.ndarray
    dense: np.ndarray

    def parts(self, size: int = 500) -> Iterator[tuple[int, Features]]:
        """Runs of rows with the position of their first one, so that work on all rows needs little memory."""
        for low in range(0, len(self.begin) - 1, size):
            begin = self.begin[low:low + size + 1]
            yield low, Features(begin - begin[0], self.cells[begin[0]:begin[-1]], self.dense[low:low + size])

    def rows(self, chosen: np.ndarray) -> Features:
        sizes = np.diff(self.begin)[chosen]
        begin = np.concatenate([[0], np.cumsum(sizes)])
        inner = np.arange(begin[-1]) - np.repeat(begin[:-1], sizes)
        return Features(begin, self.cells[np.repeat(self.begin[:-1][chosen], sizes) + inner], self.dense[chosen])


class LinearModel(NamedTuple):
    """Logistic regression over cells and measures."""

    cells: np.ndarray
    dense: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    bias: float

    def score(self, x: Features) -> np.ndarray:
        sizes = np.diff(x.begin)
        row = np.repeat(np.arange(len(sizes)), sizes)
        sums = np.bincount(row, self.cells[x.cells], minlength=len(sizes)) / np.sqrt(np.maximum(sizes, 1))
        return sums + np.clip((x.dense - self.centre) / self.spread, -5, 5) @ self.dense + self.bias


class QualityModel(NamedTuple):
    text: LinearModel
    metadata: LinearModel
    weights: np.ndarray  # of both views' scores, and a constant


# what is kept of a word, packed, as workers keep many
WORD = np.dtype([("cell", "<i4"), ("looks", "<f4", 6)])


def _shape(word: bytes) -> bytes:
    """Cell of a word without case and outer punctuation, and what its spelling looks like."""
    text = word.decode("utf-8", "replace")
    core = text.strip(".,;:!?\"'()[]").lower()
    letters = sum(map(str.isalpha, text))
    looks = text.isupper() and letters > 1, letters < len(text.strip(".,")), letters == 0, any(map(str.isdigit, text)), "!" in text, len(text)
    return struct.pack("<i6f", hash_text(core) >> (64 - WORD_BITS), *looks)


def hash_text(text: str) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"))


def text_features(texts: pa.Array, memory: WordMemory) -> Features:
    """Different words of each text, and shares of word shapes, repeated words and text length."""
    words = split_words(texts)
    found, place = distinct_words(words)
    known = np.frombuffer(b"".join(memory.results(found, lambda new: [_shape(w) for w in new])), WORD)[place]
    n, sizes = len(texts), np.diff(words.first)
    row = np.repeat(np.arange(n), sizes)
    pairs = np.unique(row * (1 << WORD_BITS) + known["cell"])
    owner, cells = np.divmod(pairs, 1 << WORD_BITS)
    dense = np.zeros((n, SHAPES))
    for j in range(known["looks"].shape[1]):
        dense[:, j] = np.bincount(row, known["looks"][:, j], minlength=n) / np.maximum(sizes, 1)
    dense[:, -2] = np.bincount(owner, minlength=n) / np.sqrt(np.maximum(sizes, 1))
    dense[:, -1] = np.log1p(sizes)
    return Features(np.searchsorted(owner, np.arange(n + 1)), cells, dense)


def metadata_features(columns: dict[str, pa.Array]) -> Features:
    """Metadata values of each row as cells: texts as they are, numbers by their power of two."""
    n = len(next(iter(columns.values())))
    cells = np.empty((n, len(columns)), np.int64)
    for j, (name, column) in enumerate(columns.items()):
        values = column.to_pylist()
        for i, v in enumerate(values):
            key = v if isinstance(v, str) or v is None else int(abs(v)).bit_length()
            cells[i, j] = hash_text(f"{name}={key}") >> (64 - METADATA_BITS)
    return Features(np.arange(n + 1) * len(columns), cells.ravel(), np.zeros((n, 1)))


def fit(x: Features, y: np.ndarray, width: int, epochs: int = 12, rate: float = 0.5, decay: float = 1e-5, seed: int = 0) -> LinearModel:
    """Logistic regression by mini-batches with a step size per weight.

    A cell counts by its log ratio between the classes, smoothed so that cells of a few rows weigh
    little; so rare but telling words outweigh the many words of no class.
    """
    share, seen = y.mean(), np.zeros((2, width))
    for low, part in x.parts():
        owner = np.repeat(y[low:low + len(part.dense)], np.diff(part.begin))
        for k in (0, 1):
            seen[k] += np.bincount(part.cells[owner == k], minlength=width)
    bad, good = seen
    ratio = np.log((good + 4 * share) * (1 - share) / ((bad + 4 * (1 - share)) * share))
    centre, spread = x.dense.mean(axis=0), x.dense.std(axis=0) + 1e-6
    model = LinearModel(np.zeros(width), np.zeros(x.dense.shape[1]), centre, spread, 0.0)
    seen_cells, seen_dense, seen_bias = np.full(width, 1e-3), np.full(x.dense.shape[1], 1e-3), 1e-3
    rng, batch = np.random.default_rng(seed), 64
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for low in range(0, len(y), batch):
            part = x.rows(order[low:low + batch])
            error = 1 / (1 + np.exp(-np.clip(model.score(part), -30, 30))) - y[order[low:low + batch]]
            sizes = np.diff(part.begin)
            cells, at = np.unique(part.cells, return_inverse=True)
            slope = np.bincount(at, np.repeat(error / np.sqrt(np.maximum(sizes, 1)), sizes), minlength=len(cells)) * ratio[cells] + decay * model.cells[cells]
            seen_cells[cells] += slope ** 2
            model.cells[cells] -= ratio[cells] * rate * slope / np.sqrt(seen_cells[cells])
            slope = np.clip((part.dense - centre) / spread, -5, 5).T @ error / len(error)
            seen_dense += slope ** 2
            model.dense[:] -= 0.1 * slope / np.sqrt(seen_dense)
            seen_bias += error.mean() ** 2
            model = model._replace(bias=model.bias - 0.1 * error.mean() / seen_bias ** 0.5)
    return model


def _calibrate(scores: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a small logistic regression (Newton's method), the last one constant."""
    x = np.column_stack([scores, np.ones(len(y))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, x.T @ (p - y) + 1e-2 * weights)
    return weights


def _sample(docs: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of the id; all if there are no more."""
    rows = docs.select("doc_id").count()
    return docs if rows <= most else docs.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < (most << 20) // rows)


def _listed(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(values))


def document_features(docs: DataFrame, metadata: list[str], carry: list[str]) -> DataFrame:
    """Features of every whole text and its metadata, written once for all later passes.

    Returns the columns ``carry`` as ``c0``, ``c1`` and so on, so that any name can be carried, then
    ``cells`` (of the text's words), ``looks`` (measures of the text) and ``meta`` (cells of the metadata).
    """
    needed = ["text", *metadata, *[name for name in carry if name not in ("text", *metadata)]]
    places = [f"c{i}" for i in range(len(carry))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(KEPT_WORDS)
        for batch in batches:
            for low, chunk in text_chunks(batch.column(0), CHUNK_BYTES):
                own = batch.slice(low, len(chunk))
                x = text_features(chunk, memory)
                z = metadata_features({name: own.column(1 + j) for j, name in enumerate(metadata)})
                features = [_listed(x.cells.astype(np.int32), x.begin), _listed(x.dense.astype(np.float32).ravel(), np.arange(len(chunk) + 1) * SHAPES),
                            _listed(z.cells.astype(np.int32), z.begin)]
                yield pa.record_batch([*[own.column(needed.index(name)) for name in carry], *features], names=[*places, "cells", "looks", "meta"])

    schema = docs.select(carry).toDF(*places).withColumns({"cells": F.expr("array(0)"), "looks": F.expr("array(0F)"), "meta": F.expr("array(0)")}).schema
    return written(map_arrow(docs.select(needed), run, schema), "features")


def _views(cells: pa.Array, looks: pa.Array, meta: pa.Array) -> tuple[Features, Features]:
    """Both views of some rows of ``document_features``."""
    begins = [column.offsets.to_numpy().astype(np.int64) for column in (cells, meta)]
    flat = [column.flatten().to_numpy(zero_copy_only=False) for column in (cells, looks, meta)]
    return (Features(begins[0] - begins[0][0], flat[0], flat[1].astype(float).reshape(len(cells), SHAPES)),
            Features(begins[1] - begins[1][0], flat[2], np.zeros((len(cells), 1))))


def _scores(features: DataFrame, models: list[LinearModel]) -> Column:
    """Scores of a row by the text model and by the metadata model, as an array."""
    ship_package(features.sparkSession)
    shared = features.sparkSession.sparkContext.broadcast(models)

    def run(cells: pa.Array, looks: pa.Array, meta: pa.Array) -> pa.Array:
        scores = np.zeros((len(cells), 2))
        for i, (model, view) in enumerate(zip(shared.value, _views(cells, looks, meta))):
            for low, part in view.parts():
                scores[low:low + len(part.dense), i] = model.score(part)
        return _listed(scores.ravel(), np.arange(len(cells) + 1) * 2)

    run.__annotations__ = {"cells": pa.Array, "looks": pa.Array, "meta": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<double>")("cells", "looks", "meta")


def _joined(parts: list[Features]) -> Features:
    """The rows of all parts, copied out of the tables they came from."""
    sizes = np.concatenate([np.diff(part.begin) for part in parts])
    return Features(np.concatenate([[0], np.cumsum(sizes)]), np.concatenate([part.cells for part in parts]), np.concatenate([part.dense for part in parts]))


def _gathered(rows: DataFrame, order: list[str]) -> tuple[pa.Table, tuple[Features, Features]]:
    """A bounded number of rows with their features, in a fixed order."""
    table = rows.toArrow().sort_by([(name, "ascending") for name in order]).combine_chunks()
    columns = [table[name].combine_chunks() for name in ("cells", "looks", "meta")]
    return table, _views(*[c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns])


def _surest(features: DataFrame, labels: DataFrame, models: list[LinearModel], scales: list[np.ndarray], sure: float, most: int) -> DataFrame:
    """The unlabelled documents that each view is surest of, at most ``most`` of each class.

    All unlabelled documents are scored. Equal documents count once, so that copies don't crowd out
    others. Returns ``c0`` (the id), ``view`` and ``good``.
    """
    scored = features.where("c0 IS NOT NULL").select("c0", _scores(features, models).alias("scores")).join(labels, F.col("c0") == labels["doc_id"], "leftanti")
    logits = [F.round(F.col("scores")[i] * float(a) + float(b), 6).alias(f"logit{i}") for i, (a, b) in enumerate(scales)]
    different = written(scored.select("c0", *logits).groupBy("logit0", "logit1").agg(F.min("c0").alias("c0")), "logits")
    least = float(np.log(sure / (1 - sure)))
    chosen = None
    for view in range(2):
        for good in (0, 1):
            trust = F.col(f"logit{view}") * (1 if good else -1)
            part = different.where(trust > least).orderBy(trust.desc(), F.xxhash64("c0")).limit(most).select("c0", F.lit(view).alias("view"), F.lit(good).alias("good"))
            chosen = part if chosen is None else chosen.unionByName(part)
    return chosen


def co_train(features: DataFrame, labels: DataFrame, rounds: int = 3, sure: float = 0.97, most_labelled: int = 20_000, most_chosen: int = 2_500) -> QualityModel | None:
    """Learn from columns ``doc_id`` and ``good`` (0 or 1) of ``labels`` and from unlabelled documents.

    ``features`` comes from ``document_features`` with the id carried first. Training takes about
    ``most_labelled`` labelled documents at most, chosen by a hash of the id; a fifth of them only
    serves calibration. In each round both views score all unlabelled documents, and each teaches the
    other the ``most_chosen`` documents of either class that it is surest of. Returns None if the
    labelled documents are not of both kinds.
    """
    labels = written(labels.where("doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id").agg(F.min("good").cast("int").alias("good")), "labels")
    sample = _sample(labels.join(features.select("c0"), F.col("doc_id") == F.col("c0"), "leftsemi"), most_labelled)
    table, views = _gathered(features.join(F.broadcast(sample), F.col("c0") == F.col("doc_id")).select("doc_id", "good", "cells", "looks", "meta"), ["doc_id"])
    ids, y = table["doc_id"].to_numpy().astype(np.int64), table["good"].to_numpy()
    aside = mix(ids.view(np.uint64)) % np.uint64(5) == 0
    known = np.flatnonzero(~aside)
    if min(np.bincount(y[known], minlength=2)[:2], default=0) == 0 or len(np.unique(y[aside])) < 2:
        return None
    widths = 1 << WORD_BITS, 1 << METADATA_BITS
    pick = lambda view, rows: _joined([view.rows(rows[low:low + 500]) for low in range(0, len(rows), 500)] or [view.rows(rows)])
    basics, tests = [pick(view, known) for view in views], [pick(view, np.flatnonzero(aside)) for view in views]
    del table, views
    lessons = [(basic, y[known]) for basic in basics]
    for turn in range(rounds + 1):
        models = [fit(x, goals, width) for (x, goals), width in zip(lessons, widths)]
        if turn == rounds:
            break
        scales = [_calibrate(model.score(test)[:, None], y[aside]) for model, test in zip(models, tests)]
        chosen = F.broadcast(_surest(features, labels, models, scales, sure, most_chosen))
        table, others = _gathered(features.join(chosen, "c0").select("c0", "view", "good", "cells", "looks", "meta"), ["c0", "view"])
        view, good = table["view"].to_numpy(), table["good"].to_numpy()
        for i in range(2):
            taught = np.flatnonzero(view == 1 - i)
            lessons[i] = _joined([basics[i], pick(others[i], taught)]), np.concatenate([y[known], good[taught]])
        del table, others
    pa.default_memory_pool().release_unused()
    return QualityModel(*models, _calibrate(np.column_stack([model.score(test) for model, test in zip(models, tests)]), y[aside]))


def score_documents(features: DataFrame, model: QualityModel | None, carry: list[str]) -> DataFrame:
    """The carried columns under their names ``carry``, and ``score``, the probability of being good.

    Null and empty texts are scored by what they have. Without a model all scores are 1.
    """
    score = F.lit(1.0)
    if model:
        a, b, c = map(float, model.weights)
        features = features.withColumn("scores", _scores(features, [model.text, model.metadata]))
        score = 1 / (1 + F.exp(-(F.col("scores")[0] * a + F.col("scores")[1] * b + c)))
    return features.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(carry)], score.alias("score"))


METADATA = ["lang", "source", "n_chars"]


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, carry: list[str] | None = None) -> DataFrame:
    """Train on ``labels`` and judge all documents: the columns ``carry``, ``score`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, ``labels`` has
    ``doc_id``, ``quality`` and ``toxic`` (0 or 1); any may be null. ``doc_id`` is always
    carried; columns named like a result are replaced. A document is good if its
    quality is 1 and it isn't toxic; labels with a null are left out. Equal documents score alike,
    and repeated rows come out as often as they came in.
    """
    good = labels.select("doc_id", F.expr("int(quality = 1 AND toxic = 0)").alias("good")).where("doc_id IS NOT NULL")
    carry = ["doc_id", *[name for name in carry or [] if name not in ("doc_id", "score", "kept")]]
    features = document_features(docs, METADATA, carry)
    return score_documents(features, co_train(features, good), carry).withColumn("kept", F.col("score") >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of a data folder, learned from its labels."""
    return classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
