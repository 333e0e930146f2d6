"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUT

Each stage takes a Spark session, the previous stage's output, and the data directory, which also
contains `labels` and `benchmark`. All stages but the last preserve the input schema, including any
extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, length, struct

from schemaledger import build_session
from schemaledger.distributed.scratch import new_scratch_path, scratch_scope
from schemaledger.llm.chosen_path import drop_near_duplicates
from schemaledger.llm.decontamination import decontaminate
from schemaledger.llm.documents import read_table
from schemaledger.llm.line_runs import remove_repeated_runs
from schemaledger.llm.quality import filter_resampled
from schemaledger.llm.queries import packing_manifest


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out low-quality, toxic, null and blank documents using importance resampling."""
    return filter_resampled(docs, read_table(spark, data_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents this leaves blank."""
    deduped = remove_repeated_runs(
        docs.select("doc_id", "text", struct("*").alias("given"))
    )
    retained = deduped.filter((col("n_removed_lines") == 0) | col("text").rlike(r"\S"))
    return _refresh_char_count(
        retained.select(
            inline(array(retained["given"].withField("text", retained["text"])))
        )
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates or duplicate rows."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    return _refresh_char_count(
        decontaminate(docs, read_table(spark, data_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split each document into sequences of power-of-two lengths, treating null text as empty."""
    return packing_manifest(docs)


STAGES = [
    ("quality", select_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", remove_benchmark),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table and return the packing manifest.

    Each stage's output is written as Parquet to a new directory `out/<stage name>` and read back by
    the next stage. If `out` is omitted, the outputs are deleted when the application exits.
    """
    out = out or new_scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, data_dir)
            result.write.parquet(f"{out}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{out}/{name}")
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text`, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out", help="a new folder for the table of each stage")
    print(
        run_pipeline(build_session(), **vars(parser.parse_args())).count(), "sequences"
    )
