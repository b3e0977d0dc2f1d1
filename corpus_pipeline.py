"""From raw documents to token files: quality filter, near duplicates, benchmark leaks, source mix.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the ``documents`` table and
``folder`` holds the other tables, and returns a table that is written before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.benchmark_leaks import find_leaks
from rivulet.llm.frames import written
from rivulet.llm.quality_classifier import classify_quality
from rivulet.llm.shingle_join import linked_documents
from rivulet.llm.source_mix import mix_sources
from rivulet.llm.token_files import load_tokenizer, token_file_digests
from rivulet.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    # the classifier adds a score and a verdict; documents may have columns of these names
    own = {name: f"{name} of the document" for name in ("score", "kept") if name in docs.columns}
    carried = docs.withColumnsRenamed(own)
    judged = classify_quality(carried, read_table(spark, folder, "labels"), carry=carried.columns)
    return judged.where("kept").select([F.col(f"`{own.get(name, name)}`").alias(name) for name in docs.columns])


def with_ids(docs: DataFrame) -> DataFrame:
    """Give every document without an id one of its own, from 2 ** 62 on, so that it can be named."""
    nameless = docs.where("doc_id IS NULL").withColumn("doc_id", F.lit(1 << 62) + F.monotonically_increasing_id())
    return docs.where("doc_id IS NOT NULL").unionByName(written(nameless, "nameless"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; those without an id get one."""
    docs = with_ids(docs)
    first = linked_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "leftsemi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = written(find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "leftanti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target."""
    whole = docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    return mix_sources(whole).select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and describe each document in them."""
    return token_file_digests(docs, load_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources to target weights", mix),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), "stage")
    return docs
