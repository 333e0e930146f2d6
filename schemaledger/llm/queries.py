"""Queries that run each corpus operator on its full input table in a data directory.

The directory holds the Parquet tables `documents` (`doc_id`, `text`), `labels` (`doc_id`,
`quality`, `toxic`), `benchmark` (`item_id`, `text`), `pages` (`page_id`, `url`, `html`) and
`embeddings` (`vec_id`, `embedding`). Tokenizers are loaded from TOKENIZER_DIR unless a directory is
passed. See each operator's docstring for how it handles null, empty and duplicate rows.
"""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2

from schemaledger.distributed.scratch import new_scratch_path
from schemaledger.llm import personal_data, secret_scan, spans
from schemaledger.llm.chosen_path import cluster_near_duplicates
from schemaledger.llm.decontamination import find_contamination
from schemaledger.llm.documents import read_table
from schemaledger.llm.html_text import extract_main_text
from schemaledger.llm.length_buckets import (
    tokenize_into_binary_chunks,
    bucket_by_length,
)
from schemaledger.llm.line_runs import remove_repeated_runs
from schemaledger.llm.neighbours import find_nearest_neighbours
from schemaledger.llm.quality import resample
from schemaledger.llm.token_matrices import pack_best_fit, write_matrices
from schemaledger.llm.tokenization import get_tokenizer_path

CONTAMINATION_SQL = (
    Path(__file__).with_name("contamination.sql").read_text(encoding="utf-8")
)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a hash of the base spans, and a list of all spans."""
    spans_df = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*secret_scan.BASE_KINDS)
    )
    return _build_span_report(spans_df, base_spans, secret_scan.BASE_KINDS)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a hash of the base spans, and a list of all spans."""
    spans_df = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return _build_span_report(spans_df, base_spans, personal_data.BASE_KINDS)


def packed_token_matrices(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed rows of 2,048 byte-level token ids, and return the rows.

    Without `output_path`, the table is temporary and is deleted when the application ends.
    """
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    sequences = pack_best_fit(
        read_table(spark, data_dir, "documents"), tokenizer_path, end_id=50256
    )
    return write_matrices(sequences, output_path or new_scratch_path(spark))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling keeps it."""
    return resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, and report what was removed."""
    return remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of links."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, without markup or boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items matched."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def power_of_two_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_manifest` for all documents."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """List each chunk of at most 4,096 word-level tokens with its checksum, sequence and batch."""
    chunks_df = tokenize_into_binary_chunks(
        docs, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    checksums_df = chunks_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return bucket_by_length(checksums_df).selectExpr(
        *checksums_df.columns, "sequence_id", "0L AS offset", "batch_no"
    )


def _build_span_report(
    spans_df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    count_cols = (
        expr(f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in kinds
    )
    return spans_df.withColumn("base", base_spans).select(
        "doc_id",
        *count_cols,
        sha2(spans.listed(col("base")), 256).alias("base_sha256"),
        spans.listed(col("spans")).alias("spans"),
    )
