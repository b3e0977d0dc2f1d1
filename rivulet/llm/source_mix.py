"""Mixing sources to target weights by Pareto order sampling, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.frames import written
from rivulet.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
BINS = 4096
# words of a text that is half as long as makes a difference to its chance
HALF_LONG = 500


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACES), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Share the total size among sources by weight, none above ``most`` times its own size.

    ``sizes`` has ``source`` and ``source_size``; other columns are kept. Sources in code point order, null last, weigh 1, 2,
    3, 1, 2, 3 and so on. What a full source cannot take goes to the others by weight, until none is
    above its limit: all sources that are not full then get the same amount per weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = weighed.withColumn("level", (F.sum("source_size").over(whole) - full) / left)
    shared = level.withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(whole)["level"])
    return shared.select(*sizes.columns, F.coalesce(F.least(F.col("level") * F.col("weight"), F.col("limit")), F.lit(0.0)).alias("target"))


def _length(size: Column) -> Column:
    """Length of a text in thousandths, from 0 for an empty one towards 1000; whole, so that sums are exact."""
    return F.floor(size * 1000 / (size + HALF_LONG))


def inclusion_chance(size: Column, chance: Column, usual_length: Column) -> Column:
    """Chance of a document to get one more copy, higher for longer texts.

    ``chance`` is that of its source's average word and ``usual_length`` the mean length of the source's
    texts, weighted by their words. So the expected words of a source are ``chance`` times its size, and
    every document's chance lies between ``chance ** 2`` and ``1 - (1 - chance) ** 2``.
    """
    own = chance + chance * (1 - chance) * (_length(size) - usual_length) / 1000
    return F.greatest(F.lit(1e-12), F.least(F.lit(1 - 1e-12), own))


def _rank(chance: Column, seed: int) -> Column:
    """Random odds of a document divided by its inclusion odds, mapped from (0, inf) to (0, 1)."""
    random = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    rank = random / (1 - random) / (chance / (1 - chance))
    return rank / (1 + rank)


def mix_sources(docs: DataFrame, most: float = 3.0, seed: int = 7) -> DataFrame:
    """Decide how often each document enters a mix of the sources.

    ``docs`` has ``doc_id``, ``source`` and ``text`` (any may be null); its other columns are
    ignored. A source's target divided by its size gives the copies that every document gets for
    certain, and the mean inclusion probability of one more copy; a document's own is higher the longer
    it is (``inclusion_chance``). For that copy documents are ranked by random odds over inclusion odds, and taken in rank order until their words reach the source's
    rest. Returns the input columns and ``size`` (words), ``source_size``, ``target`` and ``copies``
    (0 to ``most``); clashing input columns are replaced. Reruns agree, as ranks come from the ids;
    repeated rows share their rank.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*added).withColumn("size", word_count(F.col("text")))
    thin = written(docs.select("doc_id", "source", "size"), "sizes")
    targets = source_targets(thin.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * _length(F.col("size"))).alias("lengths")), most)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("certain", F.floor(times + 1e-9)).withColumn("chance", F.greatest(times - F.col("certain"), F.lit(0.0)))
    usual = F.when(F.col("source_size") > 0, F.col("lengths") / F.col("source_size")).otherwise(0.0)
    plan = written(plan.withColumn("usual_length", usual).withColumn("wanted", F.col("chance") * F.col("source_size")).drop("lengths"), "targets")

    # words by rank bin, then by finer bins inside the bin where a source's rest is reached
    def crossing(ranked: DataFrame, place: Column, names: list[str]) -> DataFrame:
        bins = ranked.groupBy("source", "wanted", place.alias("bin")).agg(F.sum("size").alias("words"))
        running = bins.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("bin")))
        reached = running.where("upto > wanted").groupBy("source").agg(F.min(F.struct("bin", "upto", "words")).alias("at"))
        return reached.select("source", F.col("at.bin").alias(names[0]), (F.col("at.upto") - F.col("at.words")).alias(names[1]), F.col("at.words").alias(names[2]))

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    ranked = thin.join(plan, same(thin, plan)).drop(plan["source"]).withColumn("rank", _rank(inclusion_chance(F.col("size"), F.col("chance"), F.col("usual_length")), seed) * BINS)
    coarse = written(crossing(ranked, F.floor("rank"), ["bin", "before", "bin_words"]), "coarse")
    inside = ranked.join(coarse, same(ranked, coarse)).drop(coarse["source"]).where(F.floor("rank") == F.col("bin")).withColumn("wanted", F.col("wanted") - F.col("before"))
    fine = crossing(inside, F.floor((F.col("rank") - F.floor("rank")) * BINS), ["fine", "fine_before", "fine_words"])
    cut = (plan.join(coarse, same(plan, coarse), "left").drop(coarse["source"]))
    cut = cut.join(fine, same(cut, fine), "left").drop(fine["source"])
    # the last bin enters if that comes nearer to the target than leaving it out
    nearer = F.col("fine_words") < 2 * (F.col("wanted") - F.col("before") - F.col("fine_before"))
    limit = F.when(F.col("chance") <= 0, -1.0).otherwise(F.coalesce(F.col("bin") + (F.col("fine") + F.when(nearer, 1).otherwise(0)) / float(BINS), F.lit(2.0 * BINS)))
    # one column holds what decides, under a name that documents don't have
    cut = written(cut.select("source", "source_size", "target", F.struct("certain", "chance", "usual_length", limit.alias("limit")).alias("_mix")), "cuts")
    mixed = docs.join(cut, same(docs, cut)).drop(cut["source"])
    extra = F.when(_rank(inclusion_chance(F.col("size"), F.col("_mix.chance"), F.col("_mix.usual_length")), seed) * BINS < F.col("_mix.limit"), 1).otherwise(0)
    return mixed.withColumn("copies", (F.col("_mix.certain") + extra).cast("int")).drop("_mix")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of a data folder the mix takes, repeats counted."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
