"""Languages of the parts of a text, learned from labelled documents.

Every word gets a score per language from its character trigrams; languages that never use the
word's script are ruled out first. The most likely sequence of languages, where each switch costs a
penalty, then labels the spans of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.frames import map_arrow, written
from rivulet.llm.words import WordMemory, distinct_words, mix, split_words, text_chunks
from rivulet.sources.tables import read_table

UNKNOWN = "und"

# first and last code point of the main blocks of each script; other letters have no script
SCRIPTS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0xAC00, 0xD7AF)],
}
_RANGES = sorted((low, high, i) for i, blocks in enumerate(SCRIPTS.values()) for low, high in blocks)
_LOWS, _HIGHS, _SCRIPT_OF = (np.array(x) for x in zip(*_RANGES))
N_SCRIPTS = len(SCRIPTS) + 1

TRIGRAM_BITS = 16
RULED_OUT = -1e6


class LanguageModel(NamedTuple):
    languages: list[str]
    trigrams: np.ndarray  # log probabilities, one row per trigram cell, one column per language
    scripts: np.ndarray  # which languages use each script


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each word's lower-cased letters: count and script; and all trigram cells with their word.

    A word's first and last letter form trigrams with a space.
    """
    clean = ["".join(filter(str.isalpha, w.decode("utf-8", "replace").lower())) for w in words]
    codes = np.frombuffer((" " + " ".join(clean) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    middle = np.flatnonzero(codes != 32)
    sizes = np.array([len(w) for w in clean], np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    wide = codes.astype(np.uint64)
    cells = (mix((wide[middle - 1] << np.uint64(42)) | (wide[middle] << np.uint64(21)) | wide[middle + 1]) >> np.uint64(64 - TRIGRAM_BITS)).astype(np.int64)
    first = codes[middle[np.minimum(np.cumsum(sizes) - sizes, max(len(middle) - 1, 0))]] if len(middle) else np.zeros(len(words), np.uint32)
    block = np.searchsorted(_LOWS, first, side="right") - 1
    script = np.where((block >= 0) & (first <= _HIGHS[block]), _SCRIPT_OF[block], N_SCRIPTS - 1)
    return sizes, script, cells, owner


def learn_languages(labelled: DataFrame, most_rows: int = 20_000, least_rows: int = 100, smoothing: float = 0.5) -> LanguageModel:
    """Learn trigram probabilities and scripts per language from columns ``doc_id``, ``text``, ``lang``.

    Rows without text or language are left out. If there are more than ``most_rows``, about that
    many are taken: languages with few rows keep all of them, the others share the rest evenly, and
    each has about ``least_rows`` at least. Rows are chosen by a hash of the id.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = written(labelled.groupBy("lang").count(), "languages")
    counts = sorted(r["count"] for r in sizes.collect())
    if sum(counts) > most_rows:
        rest, quota = most_rows, 0.0
        for i, n in enumerate(counts):
            quota = rest / (len(counts) - i)
            if n > quota:
                break
            rest -= n
        place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
        labelled = labelled.join(F.broadcast(sizes), "lang").where(place * F.col("count") < max(quota, least_rows) * (1 << 20)).select("doc_id", "text", "lang")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(2).to_pylist()
            for low, chunk in text_chunks(batch.column(1)):
                words = split_words(chunk)
                found, place = distinct_words(words)
                _, script, cells, owner = _letters(found)
                language = np.repeat(np.unique(names[low:low + len(chunk)], return_inverse=True)[1], np.diff(words.first))
                for i, name in enumerate(np.unique(names[low:low + len(chunk)])):
                    times = np.bincount(place[language == i], minlength=len(found))
                    total = sums.setdefault(str(name), np.zeros((1 << TRIGRAM_BITS) + N_SCRIPTS))
                    total[:1 << TRIGRAM_BITS] += np.bincount(cells, times[owner], minlength=1 << TRIGRAM_BITS)
                    total[1 << TRIGRAM_BITS:] += np.bincount(script, times, minlength=N_SCRIPTS)
        for name, total in sums.items():
            cell = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([name] * len(cell)), "cell": pa.array(cell), "times": pa.array(total[cell].astype(np.int64))})

    counted = map_arrow(labelled, count, "lang string, cell long, times long").groupBy("lang", "cell").agg(F.sum("times").alias("times")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.zeros(((1 << TRIGRAM_BITS) + N_SCRIPTS, len(languages)))
    table[counted["cell"], np.searchsorted(languages, counted["lang"]) if languages else []] = counted["times"]
    grams, scripts = table[:1 << TRIGRAM_BITS] + smoothing, table[1 << TRIGRAM_BITS:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), scripts > 0.01 * scripts.sum(axis=0))


def _best_paths(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, for all texts of a chunk side by side (Viterbi)."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    value = np.zeros((len(sizes), scores.shape[1]))
    came = np.full(len(scores), -1, np.int16)  # the language a switch to this word would come from
    switch = np.zeros(scores.shape, bool)
    for t in range(longest):
        n = active[t]
        at, now = begin[:n] + t, value[:n]
        if t:
            best = now.argmax(axis=1)
            jump = now[np.arange(n), best][:, None] - penalty
            came[at], switch[at] = best, now < jump
            np.maximum(now, jump, out=now)
        now += scores[at]
    label = np.zeros(len(scores), np.int16)
    state = value.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        label[at] = state[:n]
        state[:n] = np.where(switch[at, state[:n]], came[at], state[:n])
    return label


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Label the spans of every whole text with learned languages.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``; ``spans``,
    an array of (first word, number of words, language) that covers all words; ``lang``, the
    language with the most letters; and ``score``, its share of the letters. Texts without a letter
    (or null), and all texts if the model knows no language, have no spans, language ``und`` and
    score 0. A word whose script no learned language uses says nothing; ties go to the language
    that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, memory = shared.value, WordMemory()
        names = np.array([*known.languages, UNKNOWN])

        def compute(new: list[bytes]) -> list[np.ndarray]:
            sizes, script, cells, owner = _letters(new)
            scores = np.stack([np.bincount(owner, known.trigrams[cells, j], minlength=len(new)) for j in range(len(names) - 1)], axis=1)
            candidates = known.scripts[script]
            scores = np.where(candidates | ~candidates.any(axis=1, keepdims=True), scores, RULED_OUT)
            scores[(sizes == 0) | ~candidates.any(axis=1)] = 0
            return list(np.column_stack([scores, sizes]))

        for batch in batches:
            for low, chunk in text_chunks(batch.column(1)):
                words = split_words(chunk)
                found, place = distinct_words(words)
                if len(names) == 1 or not found:
                    table = np.zeros((len(words.start), len(names)))
                else:
                    table = np.array(memory.results(found, compute))[place]
                letters = table[:, -1] if len(names) > 1 else np.zeros(len(table))
                label = _best_paths(table[:, :-1], words.first, penalty) if len(names) > 1 else np.zeros(len(table), np.int16)
                text = np.repeat(np.arange(len(chunk)), np.diff(words.first))
                share = np.bincount(text * len(names) + label, letters, minlength=len(chunk) * len(names)).reshape(len(chunk), len(names))
                total = share.sum(axis=1)
                best = np.where(total > 0, share.argmax(axis=1), len(names) - 1)
                # spans begin where the text or the language changes
                begins = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(label, prepend=-1) != 0))
                begins = begins[total[text[begins]] > 0]
                ends = np.minimum(np.append(begins[1:], len(text)), words.first[text[begins] + 1])
                spans = pa.StructArray.from_arrays([pa.array((begins - words.first[text[begins]]).astype(np.int32)), pa.array((ends - begins).astype(np.int32)), pa.array(names[label[begins]], pa.string())], ["first", "words", "lang"])
                offsets = np.searchsorted(text[begins], np.arange(len(chunk) + 1)).astype(np.int32)
                yield pa.record_batch({"doc_id": batch.column(0)[low:low + len(chunk)], "spans": pa.ListArray.from_arrays(pa.array(offsets), spans),
                                       "lang": pa.array(names[best], pa.string()), "score": pa.array(share[np.arange(len(chunk)), np.minimum(best, share.shape[1] - 1)] / np.maximum(total, 1))})

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, spans array<struct<first int, words int, lang string>>, lang string, score double")


def held_out(doc_id: str = "doc_id"):
    """The third of all documents that no language model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document of a data folder, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    found = label_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score")
