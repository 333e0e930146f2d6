import random

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.texts import random_prose


def write_corpus(spark, data_dir, docs_df, labels, benchmark):
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"].dtypes


def test_each_stage_removes_only_its_target_documents(spark, make_docs, tmp_path, out):
    rng = random.Random(1)
    clean_docs = {n: random_prose(rng, 120) for n in range(100)}
    # Synthetic low-quality documents.
    low_quality_docs = {
        n: random_prose(rng, 80).replace(" ", "### ") for n in range(100, 130)
    }
    benchmark_text = random_prose(rng, 30)
    unique_text = random_prose(rng, 90)
    injected_docs = {
        200: clean_docs[1],
        201: f"{clean_docs[2]}\n{unique_text}",
        202: f"{clean_docs[3]} la",
        203: f"{benchmark_text} la",
    }
    docs_df = make_docs(
        [
            *(clean_docs | low_quality_docs | injected_docs).items(),
            (4, clean_docs[4]),
            (300, None),
            (301, ""),
        ]
    )
    labels = [(n, int(n in clean_docs), 0) for n in range(0, 130, 2)]
    expected_dtypes = write_corpus(
        spark, tmp_path, docs_df, labels, [(1, benchmark_text)]
    )

    chunks_df = corpus_pipeline.run_pipeline(spark, str(tmp_path), out)

    extra_ids_by_stage = [
        [4, 200, 201, 202, 203],
        [4, 201, 202, 203],
        [201, 203],
        [201],
    ]
    for (name, _), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        stage_df = spark.read.parquet(f"{out}/{name}")
        assert stage_df.dtypes == expected_dtypes
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(
            [*clean_docs, *extra_ids]
        ), name
    expected = {
        n: (text, len(text)) for n, text in (clean_docs | {201: unique_text}).items()
    }
    assert {
        row.doc_id: (row.text, row.n_chars) for row in stage_df.collect()
    } == expected
    assert {row.doc_id for row in chunks_df.collect()} == expected.keys()


def test_empty_tables_pass_through_every_stage(spark, make_docs, tmp_path):
    write_corpus(spark, tmp_path, make_docs([]), [], [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
