"""The whole pipeline on a small corpus: what each stage is for is gone at the end, and the rest is there."""

import os

import corpus_pipeline
from rivulet.sources.tables import read_table


def test_all_stages(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_table(spark, source, "documents").where("text IS NOT NULL").limit(300)
    plain = [r.text for r in docs.where("length(text) > 1500").limit(2).collect()]
    item = read_table(spark, source, "benchmark").where("length(text) > 100").first().text
    # made up for the test: an exact copy, a near copy and a document around a benchmark item
    planted = [(10**9 + 1, plain[0]), (10**9 + 2, plain[1] + " and one more end"), (10**9 + 3, plain[0][:600] + " " + item + " " + plain[1][:600])]
    extra = spark.createDataFrame([(i, t, "en", "planted", len(t)) for i, t in planted], "doc_id long, text string, lang string, source string, n_chars long")
    docs.unionByName(extra.select([extra[f.name].cast(f.dataType).alias(f.name) for f in docs.schema.fields])).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("benchmark", "labels"):
        read_table(spark, source, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    rows = result.collect()
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert len({r.doc_id for r in rows}) > 100 and not {i for i, _ in planted} & {r.doc_id for r in rows}
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]


def test_quality_stage_keeps_columns_named_like_its_results(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(1, "one text", "en", "a", 8, 0.25, "yes"), (None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, kept string")
    out = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert out.columns == docs.columns and {tuple(r) for r in out.collect()} == set(rows)
