"""The stages of the corpus pipeline against the reports of their operators. Added texts are made up."""

from pyspark.sql import functions as F

import corpus_pipeline
from postlens.llm import decontaminate, simhash, tables, toxicity
from postlens.settings import fresh_dir
from postlens.sources.tables import read_table


def ids(rows):
    return sorted(r[0] for r in rows.select("doc_id").collect())


def test_each_stage_keeps_what_its_report_says(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    benchmark, labels = read_table(spark, sf0001, "benchmark"), read_table(spark, sf0001, "labels")
    item = benchmark.where(F.length("text") > 60).select(
        F.lit(10**7).cast("long").alias("doc_id"), F.concat(F.lit("See this. "), "text").alias("text"),
        F.lit("en").alias("lang"), F.lit("web").alias("source"), F.lit(1).cast("long").alias("n_chars")).limit(1)
    repeated = docs.limit(3).withColumn("doc_id", F.col("doc_id") + 2 * 10**7)
    odd = docs.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    path = f"{fresh_dir(spark, 'pipeline-test')}/documents"
    docs.unionByName(item).unionByName(repeated).unionByName(repeated).unionByName(odd).write.parquet(path)

    docs, kept = spark.read.parquet(path), {}
    for name, stage in corpus_pipeline.STAGES:
        out = f"{fresh_dir(spark, 'pipeline-test')}/stage"
        stage(spark, docs, sf0001).write.parquet(out)
        before, docs = docs, spark.read.parquet(out)
        kept[name] = docs
        if name == "toxicity":
            scored = toxicity.score_documents(before, labels).where("predicted = 0")
            assert set(ids(docs.where("doc_id is not null"))) <= set(ids(before.where("doc_id is not null")))
            assert abs(docs.count() - scored.count()) <= 0.02 * before.count()
        if name == "near duplicates":
            groups = simhash.near_duplicate_groups(before).select("component_id").distinct()
            assert docs.where("doc_id is not null").select("doc_id").exceptAll(groups).count() == 0
            assert docs.where("doc_id is not null").count() == groups.where("component_id is not null").count()
        if name == "benchmark decontamination":
            leaks = decontaminate.find_leaks(before, benchmark).select("doc_id").distinct()
            assert 10**7 in ids(leaks)
            want = before.select("doc_id").join(leaks, "doc_id", "left_anti")
            assert want.exceptAll(docs.select("doc_id")).count() == 0 and want.count() == docs.count()
    assert kept["personal data"].columns == read_table(spark, sf0001, "documents").columns
    pieces = kept["packing"].groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert pieces.where("n != all").count() == 0 and pieces.count() == kept["personal data"].count()


def test_columns_with_the_names_that_stages_use_stay(spark):
    rows = [(1, "one made up text of some words", "a", "b"), (2, "one made up text of some words", "c", "d"),
            (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, leaked string")
    items = spark.createDataFrame([(1, "one made up text of some words")], "item_id long, text string")
    assert sorted(map(tuple, simhash.keep_one_per_group(docs).collect())) == [rows[0], rows[2]]
    assert [tuple(r) for r in decontaminate.drop_leaks(docs, items).collect()] == [rows[2]]
    assert tables.free_name(docs, "FP") == "_FP"


def test_texts_in_question_are_fingerprinted_once(spark):
    text = "one made up text of some words"
    docs = spark.createDataFrame([(1, text), (2, text), (3, None)], "doc_id long, text string")
    kept = simhash.keep_one_per_group(docs)
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_slices_hold_few_bytes_and_every_row(spark):
    import pyarrow as pa

    texts = ["a" * 5, None, "b" * 30, "", "c" * 4, "d" * 4, "e" * 3]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    slices = [s.column("text").to_pylist() for s in tables.text_slices(batch, most_bytes=10)]
    assert sum(slices, []) == texts
    assert all(len(s) == 1 or sum(len(t or "") for t in s) <= 10 for s in slices)
