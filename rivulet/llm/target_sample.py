"""Importance resampling: draw the documents whose words look most like those of a target text set.

Words are hashed into buckets. A bucket's gain is the log ratio of its share in the target and in the
corpus, and a document's weight is the mean gain of its words. Random noise is added to the weights,
so that the highest sums are a weighted draw without replacement.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.frames import map_arrow, numbered, written
from rivulet.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# digits, lower-case ASCII letters and everything beyond ASCII
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SKETCH_SIZE = 4096


def word_runs(words: Column, longest: int) -> Column:
    """All runs of 1 to ``longest`` consecutive words, each joined by one space."""
    def of(size: int) -> Column:
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.array_join(F.slice(words, at, size), " "))

    return F.concat(words, *[of(size) for size in range(2, longest + 1)])


def hashed_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``features``, the bucket of every run of words, repeats included."""
    words = F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))
    hashed = F.transform(word_runs(F.col("words"), longest), lambda run: (F.crc32(run.cast("binary")) % buckets).cast("int"))
    return texts.withColumn("words", words).withColumn("n_words", F.size("words").cast("long")).withColumn("features", hashed).drop("text", "words")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket; the driver gets one number per bucket."""
    counts = np.zeros(buckets)
    for bucket, n in features.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus."""
    size = len(corpus)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + size) / ((corpus + 1) * (target.sum() + size)))).astype(np.int64)


def _weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Each document's number of features and floored mean gain, looked up in one array."""
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            n = np.diff(ends).astype(np.int64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(n), pa.array(np.diff(sums[ends]) // np.maximum(n, 1))],
                                  ["doc_id", "n_words", "n_features", "weight"])

    return map_arrow(features, weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel value drawn from the document's id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def cutoff_bracket(scores: DataFrame, total: int, wanted: int, slack: float = 0.002) -> tuple[int, int, int]:
    """Two scores between which the ``wanted``-th highest lies, and how many scores lie above both.

    A quantile sketch proposes the bracket. Exact counts outside confirm it, or it is widened.
    """
    sketch = scores.agg(F.kll_sketch_agg_bigint("score", SKETCH_SIZE)).first()[0]
    while True:
        ranks = [min(max(1 - wanted / total + side * slack, 0.0), 1.0) for side in (-1, 1)]
        low, high = scores.sparkSession.range(1).select(*[F.kll_sketch_get_quantile_bigint(F.lit(sketch), F.lit(r)) for r in ranks]).first()
        above, reached = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < wanted <= reached:
            return low, high, above
        slack *= 4


def draw_toward(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words, by likeness to the target texts.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; any may be null, and other columns
    are ignored. Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row:
    1, 2, 3... by falling score, then rising ``doc_id``, and null if not drawn. A null text has no
    features and weight 0. Rows without an id share the noise of an empty one and come first among
    equal scores. Repeated rows are drawn like different ones. An empty table gives an empty result.
    """
    features = written(hashed_features(docs.select("doc_id", "text"), longest, buckets), "features")
    gains = bucket_gains(_bucket_counts(features, buckets), _bucket_counts(hashed_features(target.select("text"), longest, buckets), buckets))
    scored = written(_weigh(features, gains).withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "scored")

    fit = F.col("n_words") >= least_words
    total = scored.where(fit).count()
    wanted = percent * total // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    low, high, above = cutoff_bracket(scored.where(fit), total, wanted)
    inside = numbered(scored.where(fit & F.col("score").between(low, high)).select("score", "doc_id"), order)
    last = inside.where(F.col("position") == wanted - above).first()
    drawn = fit & ((F.col("score") > last.score) | (F.col("score") == last.score)
                   & (F.col("doc_id").isNull() if last.doc_id is None else F.coalesce(F.col("doc_id") <= last.doc_id, F.lit(True))))
    # copies of the last row may lie beyond the wanted number
    ranked = numbered(scored.where(drawn).select(columns), order, "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).select(*columns, "rank")
            .unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents of a data folder toward the words of its benchmark items."""
    return draw_toward(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
