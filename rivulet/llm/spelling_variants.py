"""Spelling variants: words of a corpus that differ by one character, led back to their commonest form."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.frames import map_arrow, written
from rivulet.llm.word_machine import one_edit_pairs

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"
# characters of word middles that one machine is built for, and words that a set may hold before it is divided
BLOCK_CHARS, LARGE_SET = 1 << 20, 20_000


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n`` for all lower-cased runs of letters in whole texts that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run")).where(F.length("run") >= least_letters)
    # letter case is changed once per different run
    counted = runs.groupBy("run").agg(F.count("*").alias("n")).groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least_count)


def _sets(words: DataFrame) -> DataFrame:
    """Add the set of a word: all words that agree with it outside the places ``low`` to ``high``.

    ``size`` is the length of the longer word of a pair. ``middle`` is what may differ and the next character.
    """
    rest = F.col("size") - F.col("high")
    kept = F.length("word") - rest
    return words.withColumn("set", F.concat_ws(" ", "size", "low", F.substring("word", F.lit(1), F.col("low")), F.substring("word", kept + 1, rest), "high")).withColumn(
        "middle", F.substring(F.concat("word", F.lit("\0")), F.col("low") + 1, kept - F.col("low") + 1)).withColumn("short", F.length("word") < F.col("size"))


def _halves(words: DataFrame) -> DataFrame:
    """Divide the places where two words may first differ."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    return words.withColumn("part", F.explode(F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high")))).select("word", "n", "size", "part.*")


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within the sets of a task: per word their number, and the commonest with its count."""
    held, chars = [], 0
    for batch in batches:
        held.append(batch)
        chars += batch.num_rows * (pc.max(pc.utf8_length(batch["middle"])).as_py() or 0)
        if chars > BLOCK_CHARS:
            table = pa.Table.from_batches(held).combine_chunks()
            last = pc.index(table["set"], table["set"][-1]).as_py()
            yield from _block(table[:last])
            held, chars = table[last:].to_batches(), 0
    if held:
        yield from _block(pa.Table.from_batches(held))


def _block(table: pa.Table) -> Iterator[pa.RecordBatch]:
    table = table.combine_chunks()
    if table.num_rows < 2:
        return
    fresh = lambda t: np.concatenate([[True], pc.not_equal(t["set"][1:].combine_chunks(), t["set"][:-1].combine_chunks()).to_numpy(zero_copy_only=False)])
    # a word alone in its set has no near word there; pairs of short words are found in sets of their own length
    begins = fresh(table)
    without_long = table["short"].to_numpy().astype(bool)[begins][np.cumsum(begins) - 1]
    table = table.filter(pa.array(~(begins & np.append(begins[1:], True)) & ~without_long)).combine_chunks()
    if not table.num_rows:
        return
    begins, short = fresh(table), table["short"].to_numpy().astype(bool)
    second = np.concatenate([[False], short[1:] & ~short[:-1]]) & ~begins
    length = pc.utf8_length(table["middle"]).to_numpy()
    codes = np.array(table["middle"].to_pylist(), dtype=f"U{length.max()}").view(np.uint32).reshape(len(length), -1)
    starts = begins | second
    u, v = one_edit_pairs(codes, length, starts, second[starts])
    u, v = np.concatenate([u, v]), np.concatenate([v, u])
    if not len(u):
        return
    n = table["n"].to_numpy()
    rank = np.empty(len(n), np.int64)
    rank[np.lexsort((pc.rank(table["word"], sort_keys="ascending").to_numpy(), -n))] = np.arange(len(n))
    order = np.lexsort((rank[v], u))
    of, first, near = np.unique(u[order], return_index=True, return_counts=True)
    best = v[order][first]
    yield pa.record_batch([table["word"].take(pa.array(of)).combine_chunks(), pa.array(near), table["word"].take(pa.array(best)).combine_chunks(), pa.array(n[best])],
                          ["word", "near", "form", "form_n"])


def near_words(words: DataFrame, large_set: int = LARGE_SET) -> DataFrame:
    """For each word with a near one: ``word``, ``n_near``, and ``form`` and ``form_n``, its commonest near word.

    ``words`` has different words (letters only) and their counts ``n``. Two words are near if one inserted,
    deleted or replaced character makes them equal. The place of the first difference lies in the first or
    the second half of the longer word, so near words agree in all the rest: words are divided into sets by it,
    and tasks compose the machines of their sets. A set with more than ``large_set`` words is divided again by
    the same rule, down to a single place, where no set outgrows the alphabet.
    """
    rows = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size")).withColumn("low", F.lit(0)).withColumn("high", F.col("size"))
    rows, small = _halves(rows), []
    while True:
        sets = _sets(rows)
        large = written(sets.where("high - low > 1").groupBy("set").count().where(F.col("count") > large_set).select("set"), "large_sets")
        if large.isEmpty():
            break
        small.append(sets.join(large, "set", "leftanti"))
        rows = written(_halves(sets.join(large, "set", "leftsemi")), "divided")
    columns = ["set", "middle", "short", "word", "n"]
    for part in small:
        sets = sets.select(columns).unionByName(part.select(columns))
    ordered = sets.select(columns).repartition("set").sortWithinPartitions("set", "short", "middle")
    found = map_arrow(ordered, _neighbours, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def spelling_variants(docs: DataFrame, times: int = 2, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Lead the words of a corpus back to their forms.

    ``docs`` has ``text`` (null: no words); other columns are ignored. A word's form is its commonest near
    word, the first by code point if several are equally common, if that occurs at least ``times`` (2 or more) as
    often. Returns ``word``, ``form``, ``root`` (the end of the chain of forms, or the word itself), ``n``,
    ``n_near`` and ``form_n``; ``form`` and ``form_n`` are null for a word without a form. Without
    words the result is empty.
    """
    words = written(count_words(docs, least_letters, least_count), "words")
    near = words.join(near_words(words), "word", "left")
    real = F.col("form_n") >= times * F.col("n")
    forms = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(real, F.col("form")).alias("form"),
                                F.when(real, F.col("form_n")).alias("form_n")), "forms")

    # every step doubles the distance that a word looks along its chain, and counts grow along it
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.select("word", "root")
    return forms.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
