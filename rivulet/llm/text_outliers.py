"""Quality rules for texts: fixed rules on repeats, and robust outliers among similar documents.

Built-in functions only. Higher-order functions never refer to another column inside their lambda,
so that no array is computed once per element.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.frames import written
from rivulet.llm.source_mix import SPACES
from rivulet.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# name of the group of all documents
EVERYTHING = "{}"

# transformed statistics, each with the smallest standard deviation that a group may have in it
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.15),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.05),
    "repeated_lines": ("sqrt(n_dup_lines / n_words)", 0.06),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.15),
}


def _next(array: str) -> Column:
    return F.slice(array, 2, F.greatest(F.size(array), F.lit(1)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to a table with a ``text`` column, which is dropped.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words inside 8-word windows that occur at
    least twice in the text. All are 0 for null and blank texts.
    """
    text = F.coalesce("text", F.lit(""))
    out = docs.withColumn("text", text)
    out = out.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.translate(line, BLANKS, "") != ""))
    out = out.withColumns({
        "hashes": F.transform(F.array_remove(F.split("text", SPACES), ""), lambda word: F.xxhash64(word)),
        "word_chars": F.length(F.translate("text", BLANKS, "")).cast("long"),
        "n_symbols": (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    }).drop("text", "lines")
    # windows of 2, 4 and 8 words, each from two halves
    out = out.withColumn("n_words", F.size("hashes").cast("long"))
    for half in (1, 2, 4):
        out = out.withColumn("hashes", F.zip_with("hashes", F.slice("hashes", half + 1, F.greatest(F.size("hashes"), F.lit(1))), lambda a, b: F.xxhash64(a, b)))
    out = out.withColumn("hashes", F.slice("hashes", 1, F.greatest(F.size("hashes") - (REPEAT_WINDOW - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    out = out.withColumn("hashes", F.when(repeats, F.col("hashes")).otherwise(F.slice("hashes", 1, 0)))
    out = out.withColumn("windows", F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).drop("hashes")
    twins = F.filter(F.zip_with("windows", _next("windows"), lambda a, b: F.when(a["h"] == b["h"], F.struct(a["i"].alias("a"), b["i"].alias("b")))), lambda pair: pair.isNotNull())
    out = out.withColumn("twins", twins).drop("windows")
    out = out.withColumn("at", F.sort_array(F.array_union("twins.a", "twins.b"))).drop("twins")
    steps = F.zip_with("at", _next("at"), lambda a, b: F.least(F.coalesce(b - a, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
    return out.withColumn("n_repeat_words", F.aggregate(steps, F.lit(0), lambda total, step: total + step).cast("long")).drop("at")


def chi_square(probability: float, dimensions: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    k = 2 / (9 * dimensions)
    return dimensions * (1 - k + NormalDist().inv_cdf(probability) * k ** 0.5) ** 3


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the Cholesky columns ``l_i_j`` and the means ``m_i``."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{j}") * z
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _factored(moments: DataFrame, size: int) -> DataFrame:
    """Add the Cholesky factor of the covariances ``c_i_j``, column by column."""
    for j in range(size):
        for i in range(j, size):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return moments.select("group", *[f"m_{i}" for i in range(size)], *[f"l_{i}_{j}" for i in range(size) for j in range(i + 1)])


def robust_distances(rows: DataFrame, features: dict[str, float], share: float = 0.75, steps: int = 4) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the robust centre of a row's ``group``.

    The estimate is the minimum covariance determinant: from a start at the medians, each step takes
    the ``share`` of the group's rows nearest to the centre and computes mean and covariance anew,
    which never raises the determinant. ``features`` names the columns, without nulls, and the least
    standard deviation of each. Rows are counted by distance in fine bins, so no group is ever
    sorted or gathered.
    """
    names, size = list(features), len(features)
    quarters = rows.groupBy("group").agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names])
    start = quarters.select("group", *[F.col(n)[1].alias(f"m_{i}") for i, n in enumerate(names)],
                            *[(((F.col(n)[2] - F.col(n)[0]) / 1.349) ** 2 + features[n] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
                              for i, n in enumerate(names) for j in range(i + 1)])
    estimate = written(_factored(start, size), "estimate")
    within = Window.partitionBy("group").orderBy("bin")
    whole = Window.partitionBy("group")
    bin_of = F.floor(F.log(F.greatest(F.col("distance"), F.lit(1e-6))) * 16)

    def shares(placed: DataFrame) -> DataFrame:
        return placed.groupBy("group", bin_of.alias("bin")).count().withColumn("upto", F.sum("count").over(within) / F.sum("count").over(whole))

    for _ in range(steps):
        placed = rows.join(estimate, "group").withColumn("distance", _distance(names))
        cut = written(shares(placed).where(F.col("upto") >= share).groupBy("group").agg(F.min("bin").alias("cut")), "cut")
        near = placed.join(cut, "group").where(bin_of <= F.col("cut"))
        moments = near.groupBy("group").agg(*[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
                                            *[F.covar_pop(n, names[j]).alias(f"c_{i}_{j}") for i, n in enumerate(names) for j in range(i + 1)])
        estimate = written(_factored(moments.withColumns({f"c_{i}_{i}": F.col(f"c_{i}_{i}") + features[n] ** 2 for i, n in enumerate(names)}), size), "estimate")
    placed = rows.join(estimate, "group").withColumn("distance", _distance(names))
    # covariances of the nearest rows are too small for all; scale them so that the median distance fits
    middle = shares(placed).where("upto >= 0.5").groupBy("group").agg(F.greatest(F.lit(1.0), F.exp((F.min("bin") + 1) / 16) / chi_square(0.5, size)).alias("scale"))
    factors = [c for c in estimate.columns if c != "group"]
    return placed.join(written(middle, "scale"), "group").withColumn("distance", F.col("distance") / F.col("scale")).drop("scale", *factors)


def judge_texts(docs: DataFrame, probability: float = 0.99999, least_rows: int = 100) -> DataFrame:
    """Judge every document by fixed rules and by its distance from documents of its kind.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; any may be null, and null is a language
    or source of its own. Repeated rows are judged one by one. Returns the counts of ``text_statistics``, ``base_failed``
    (under 20 words, or over 30 % of the words in repeated windows), ``distance`` (null if
    base_failed) and ``kept``. A document that passes the base rules is kept unless its distance is
    beyond the ``probability`` quantile. Its kind is its source within its language; sources with
    fewer than ``least_rows`` passing documents are judged by the estimate of their whole language,
    and languages with fewer by that of all documents.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    stats = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    stats = written(stats.withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))
                    .withColumn("row", F.monotonically_increasing_id()), "statistics")
    key = lambda *names: F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    passed = stats.where("NOT base_failed").select("row", key("lang", "source").alias("own"), key("lang").alias("pool"), *[F.expr(value).alias(name) for name, (value, _) in FEATURES.items()])
    language = Window.partitionBy("pool")
    sizes = passed.groupBy("own", "pool").count().withColumn("pool_count", F.sum("count").over(language))
    judge = F.when(F.col("count") >= least_rows, F.col("own")).when(F.col("pool_count") >= least_rows, F.col("pool")).otherwise(EVERYTHING)
    sizes = sizes.withColumn("judge", judge).withColumn("pooled", F.max(F.col("judge") == F.col("pool")).over(language))
    sizes = written(sizes.select("own", "judge", "pooled"), "groups")
    # a row counts in its own group and in every wider one that judges some rows
    wider = [F.when(F.col("pooled"), F.col("pool"))] + [F.lit(EVERYTHING)] * (not sizes.where(F.col("judge") == EVERYTHING).isEmpty())
    groups = F.array_distinct(F.array_compact(F.array(F.when(F.col("judge") == F.col("own"), F.col("own")), *wider)))
    rows = written(passed.join(sizes, "own").withColumn("group", F.explode(groups)).withColumn("judges", F.col("group") == F.col("judge")).drop("own", "pool", "judge", "pooled"), "features")
    judged = robust_distances(rows, {name: least for name, (_, least) in FEATURES.items()}).where("judges").select("row", "distance")
    kept = F.expr("NOT base_failed") & F.coalesce(F.col("distance") <= chi_square(probability, len(FEATURES)), F.lit(True))
    return stats.join(judged, "row", "left").select("doc_id", *counts, "base_failed", kept.alias("kept"), "distance")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document of a data folder."""
    return judge_texts(read_table(spark, folder, "documents"))
