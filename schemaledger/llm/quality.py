"""Data selection by importance resampling (Xie et al., 2023).

Two generative models over hashed unigrams and bigrams are fitted, one on the documents labelled
good and one on the whole corpus. A document's importance weight is its likelihood ratio. Taking the
top k by log weight plus Gumbel noise gives a weighted sample without replacement.

A few abusive words barely change that ratio, so a second pair of models compares the documents
labelled toxic with those labelled non-toxic. These count word stems, because each form of a highly
inflected insult is too rare to learn on its own. A few stems can decide the result, so each is
counted in two buckets and read as their minimum (count-min sketch), which tolerates one collision.

Documents are assigned to folds by text hash and scored with the counts of the other folds, so
thresholds are always tuned on out-of-fold scores.
"""

import string
from collections.abc import Iterator
from math import log, sinh
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count_if,
    expr,
    floor,
    lit,
    ln,
    shiftrightunsigned,
    xxhash64,
)

from schemaledger.distributed.joins import broadcast_if_small
from schemaledger.distributed.scratch import materialize
from schemaledger.llm import batches
from schemaledger.llm.documents import (
    DOC_KEY_TYPE,
    doc_id,
    doc_key,
    unwrap_documents,
    wrap_documents,
)
from schemaledger.llm.numbering import with_row_number

_TOKEN_CLASSES = batches.build_byte_class_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    string.punctuation.encode(),
)
_START_TOKEN, _REPEAT_TOKEN = 1, 2
_MODELS = _OTHER_NGRAMS, _GOOD_NGRAMS, _HARMLESS_STEMS, _TOXIC_STEMS = range(4)
_LABEL_COLUMNS = ["is_good", "is_poor", "is_toxic"]
_MAX_BATCH_BYTES = 2**20
_NUM_CHUNKS = 256
_NGRAM_PSEUDO_COUNT, _STEM_PSEUDO_COUNT = 3.0, 2.0
_STEM_BYTES = (4, 6, 8)
# Cap a stem's count per document, so that a word repeated in one document cannot bias the model.
_STEM_SATURATION = 3
# A stem is only a toxicity signal if it is more than four times as frequent in toxic text.
_TOXIC_MARGIN = log(4)
# Above roughly this length, the score depends only on the rate of toxicity signals per token.
_LONG_DOC_TOKENS = 1024
# Neutral pseudo-tokens added to every document, so that short ones do not get extreme weights.
_PRIOR_TOKENS = 20
_THRESHOLDS_PER_UNIT = 50


class ResamplingConfig(NamedTuple):
    """Parameters for document weighting and sample size.

    Weights are normalized to a passage of `passage_tokens` tokens to avoid length bias. `k`
    documents are sampled; the default minimizes the cost on the labelled documents, where dropping
    a good one costs `loss_ratio` times as much as keeping a bad one. The models have 2^`hash_bits`
    features in each of `folds` folds.
    """

    k: int | None = None
    loss_ratio: float = 5.0
    passage_tokens: int = 128
    hash_bits: int = 18
    folds: int = 3
    seed: int = 0


def resample(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Weight and sample `docs` using `labels` (`doc_id`, plus `quality` and `toxic` as 0 or 1).

    Returns one row per input row: `doc_id`, `n_tokens`, `log_weight`, `gumbel_key`, its 1-based
    `rank`, the flags `sampled` and `toxic`, and `keep` (sampled and not toxic).

    Null or blank text has a null weight, ranks last and is never sampled. Ties are broken by lowest
    id, and duplicate rows get consecutive ranks. Null labels are ignored, and if an id has several
    labels the worst is used. Without good labels all weights are equal, and without bad labels
    every text is kept, unless `k` is set. Other columns are ignored.
    """
    flags_df = _compute_keep_flags(docs, labels, config)
    return flags_df.select("doc.doc_id", *flags_df.drop("doc").columns)


def filter_resampled(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the full rows that `resample` keeps; duplicates are kept or dropped together."""
    rejected_df = (
        _compute_keep_flags(docs, labels, config).filter("NOT keep").select("doc")
    )
    return unwrap_documents(
        wrap_documents(docs).join(broadcast_if_small(rejected_df), "doc", "left_anti")
    )


def _compute_keep_flags(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> DataFrame:
    scores_df = _score_documents(docs, labels, config)
    gumbel_key = col("gumbel_key")
    toxicity = col("toxicity")
    if config.k is None:
        is_top_k = ~_exceeds_threshold(scores_df, -gumbel_key, col("is_poor"), config)
    else:
        is_top_k = col("rank") < config.k
    is_toxic = (toxicity > 0) & _exceeds_threshold(
        scores_df, toxicity, col("is_toxic"), config
    )
    flags_df = with_row_number(
        scores_df, [gumbel_key.desc_nulls_last(), "doc"], "rank"
    ).select(
        "doc",
        "n_tokens",
        "log_weight",
        gumbel_key,
        (col("rank") + 1).alias("rank"),
        (gumbel_key.isNotNull() & is_top_k).alias("sampled"),
        is_toxic.alias("toxic"),
    )
    return flags_df.withColumn("keep", expr("sampled AND NOT toxic"))


def _exceeds_threshold(
    scores_df: DataFrame, risk_score: Column, is_bad: Column, config: ResamplingConfig
) -> Column:
    """Check `risk_score` against the threshold that minimizes the cost on the labelled documents.

    Candidate thresholds are exponentially spaced, which bounds the number of histogram bins.
    """
    is_good = col("is_good")
    histogram = (
        scores_df.filter(risk_score.isNotNull() & (is_good | is_bad))
        .groupBy(floor(asinh(risk_score) * _THRESHOLDS_PER_UNIT))
        .agg(count_if(is_good), count_if(is_bad))
        .collect()
    )
    bins, good_counts, bad_counts = (
        np.array(sorted(histogram, reverse=True), float).reshape(-1, 3).T
    )
    gains = np.cumsum(bad_counts - config.loss_ratio * good_counts)[:-1]
    if not good_counts.any() or not (gains > 0).any():
        return lit(False)
    best_idx = np.argmax(gains)
    return risk_score >= sinh(
        (bins[best_idx] + bins[best_idx + 1] + 1) / 2 / _THRESHOLDS_PER_UNIT
    )


def _score_documents(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> DataFrame:
    if config.folds < 2 or not 8 <= config.hash_bits <= 22:
        raise ValueError(f"need at least 2 folds and 8 to 22 hash bits, not {config}")
    texts_df = _join_labels(docs, labels, config)
    counts = _count_features(texts_df, config)
    other, good, harmless, toxic = counts.sum(axis=1, keepdims=True) - counts
    weights = np.subtract(*_build_log_models(good, good + other, _NGRAM_PSEUDO_COUNT))
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        (weights, _build_log_models(toxic, harmless, _STEM_PSEUDO_COUNT))
    )

    def score_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ngram_weights, stem_models = broadcast_models.value
        for batch in batches.split_batches_by_bytes(batch_iter, _MAX_BATCH_BYTES):
            row_ids, (unigrams, bigrams) = _hash_ngram_features(
                batch, batch["fold"].to_numpy(), config.hash_bits
            )
            n_tokens = np.bincount(row_ids, minlength=len(batch))
            scale = config.passage_tokens / (n_tokens + _PRIOR_TOKENS)
            log_weight = np.bincount(
                row_ids, ngram_weights[unigrams] + ngram_weights[bigrams], len(batch)
            )
            yield (
                batch.select(["doc", *_LABEL_COLUMNS])
                .append_column("n_tokens", pa.array(n_tokens))
                .append_column(
                    "log_weight", pa.array(log_weight * scale, mask=n_tokens == 0)
                )
                .append_column(
                    "toxicity",
                    pa.array(_score_toxicity(batch, stem_models, config.hash_bits)),
                )
            )

    scored_df = texts_df.mapInArrow(
        score_partition,
        f"doc {DOC_KEY_TYPE}, is_good boolean, is_poor boolean, is_toxic boolean, n_tokens long,"
        " log_weight double, toxicity double",
    )
    # Derive the noise from a hash so that it is deterministic across task retries.
    uniform = (shiftrightunsigned(xxhash64(lit(config.seed), "doc"), 12) + 0.5) / 2**52
    return materialize(
        scored_df.withColumn("gumbel_key", col("log_weight") - ln(-ln(uniform)))
    )


def _join_labels(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> DataFrame:
    """Return each `doc` with its `text`, `fold` and labels; only `is_good` is never null."""
    is_poor = F.min(col("quality").cast("int")) == 0
    is_toxic = F.max(col("toxic").cast("int")) == 1
    labels_by_id = labels.groupBy(doc_id()).agg(
        is_poor.alias("is_poor"), is_toxic.alias("is_toxic")
    )
    texts_df = docs.select(doc_id(), doc_key(), col("text").alias("text"))
    return texts_df.join(broadcast_if_small(labels_by_id), "doc_id", "left").selectExpr(
        "doc",
        "text",
        f"pmod(doc.text_hash, {config.folds}) AS fold",
        "is_poor IS FALSE AND is_toxic IS NOT TRUE AS is_good",
        "is_poor",
        "is_toxic",
    )


def _hash_ngram_features(
    batch: pa.RecordBatch, table_ids: np.ndarray, hash_bits: int
) -> tuple[np.ndarray, list]:
    """Return each token's row index and its unigram and bigram buckets in that row's feature table.

    Tokens are runs of word characters or of punctuation. A token equal to either of the previous
    two is replaced by `_REPEAT_TOKEN`, so the models can detect repetition of any word.
    """
    tokens = batches.hash_tokens(batch["text"], _TOKEN_CLASSES)
    row_ids = tokens.owners()
    current = tokens.values.copy()
    for lag in (1, 2):
        is_repeat = (tokens.values[lag:] == tokens.values[:-lag]) & (
            row_ids[lag:] == row_ids[:-lag]
        )
        current[lag:][is_repeat] = _REPEAT_TOKEN
    previous = np.roll(current, 1)
    previous[tokens.bounds[:-1][tokens.sizes > 0]] = _START_TOKEN
    offsets = np.repeat(table_ids << hash_bits, tokens.sizes)
    return row_ids, [
        (hashes * batches.ODD_MULTIPLIER >> np.uint64(64 - hash_bits)).view(np.int64)
        + offsets
        for hashes in (current, previous * batches.ODD_MULTIPLIER + current)
    ]


def _hash_stems(batch: pa.RecordBatch) -> batches.RaggedArray:
    """Hash the stems of each lowercased token, one for each length in `_STEM_BYTES`."""
    return batches.hash_stems(pc.utf8_lower(batch["text"]), _TOKEN_CLASSES, _STEM_BYTES)


def _get_stem_buckets(
    stems: np.ndarray, table_ids: np.ndarray, hash_bits: int
) -> list[np.ndarray]:
    """Return the two bucket indices of each stem in its table."""
    hashes = stems.view(np.int64)
    offsets = table_ids << hash_bits
    return [(hashes >> shift & 2**hash_bits - 1) + offsets for shift in (0, 32)]


def _count_stems(
    batch: pa.RecordBatch, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, bucket and capped count of each text's stems. Short tokens have fewer stems."""
    stems = _hash_stems(batch)
    token_idx, length_idx = np.nonzero(np.diff(stems.values, prepend=np.uint64(0)))
    buckets = _get_stem_buckets(
        stems.values[token_idx, length_idx], stems.owners()[token_idx], hash_bits
    )
    buckets, counts = np.unique(buckets, return_counts=True)
    return (
        buckets >> hash_bits,
        buckets % 2**hash_bits,
        np.minimum(counts, _STEM_SATURATION),
    )


def _score_toxicity(
    batch: pa.RecordBatch, models: np.ndarray, hash_bits: int
) -> np.ndarray:
    """Sum the strongest toxicity signal of each token per text, normalized by the expected noise.

    Noise grows with the square root of the text length, and linearly for long texts.
    """
    stems = _hash_stems(batch)
    folds = np.repeat(batch["fold"].to_numpy(), stems.sizes)
    signals = np.zeros(len(folds), np.float32)
    for stem_hashes in stems.values.T:
        first_bucket, second_bucket = _get_stem_buckets(stem_hashes, folds, hash_bits)
        toxic, harmless = (
            np.minimum(model[first_bucket], model[second_bucket]) for model in models
        )
        signals = np.maximum(signals, toxic - harmless - _TOXIC_MARGIN)
    expected_noise = np.sqrt(
        (stems.sizes + _PRIOR_TOKENS) * (1 + stems.sizes / _LONG_DOC_TOKENS)
    )
    return np.bincount(stems.owners(), signals, len(batch)) / expected_noise


def _count_features(texts_df: DataFrame, config: ResamplingConfig) -> np.ndarray:
    """Aggregate counts by model, fold and feature. Each task shuffles one array of partial counts."""
    shape = len(_MODELS), config.folds, 2**config.hash_bits

    def get_table_ids(
        batch: pa.RecordBatch, label_col: str, positive_model: int, negative_model: int
    ) -> np.ndarray:
        model_ids = pc.if_else(
            batch[label_col], positive_model, negative_model
        ).to_numpy()
        return model_ids * config.folds + batch["fold"].to_numpy()

    def count_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(np.prod(shape), np.int64)
        for batch in batches.split_batches_by_bytes(batch_iter, _MAX_BATCH_BYTES):
            ngram_table_ids = get_table_ids(
                batch, "is_good", _GOOD_NGRAMS, _OTHER_NGRAMS
            )
            for features in _hash_ngram_features(
                batch, ngram_table_ids, config.hash_bits
            )[1]:
                np.add.at(counts, features, 1)
            if labelled_batch := batch.filter(batch["is_toxic"].is_valid()):
                stem_table_ids = get_table_ids(
                    labelled_batch, "is_toxic", _TOXIC_STEMS, _HARMLESS_STEMS
                )
                row_ids, buckets, stem_counts = _count_stems(
                    labelled_batch, config.hash_bits
                )
                np.add.at(
                    counts,
                    (stem_table_ids[row_ids] << config.hash_bits) + buckets,
                    stem_counts,
                )
        chunks = batches.matrix_to_binary(counts.reshape(_NUM_CHUNKS, -1))
        yield pa.record_batch({"chunk": np.arange(_NUM_CHUNKS), "counts": chunks})

    def merge_counts(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batch_iter:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"]):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                )
        for chunk, total in totals.items():
            yield pa.record_batch({"chunk": [chunk], "counts": [total.tobytes()]})

    schema = "chunk long, counts binary"
    partial_counts_df = texts_df.select(
        "text", "fold", "is_good", "is_toxic"
    ).mapInArrow(count_partition, schema)
    feature_counts = np.zeros(shape, np.int64)
    for chunk, total in (
        partial_counts_df.repartition("chunk")
        .mapInArrow(merge_counts, schema)
        .collect()
    ):
        feature_counts.reshape(_NUM_CHUNKS, -1)[chunk] = np.frombuffer(total, np.int64)
    return feature_counts


def _build_log_models(
    counts: np.ndarray, baseline_counts: np.ndarray, pseudo_count: float
) -> np.ndarray:
    """Return two models' equally scaled and smoothed log counts, each flattened across folds."""
    scale = counts.sum(axis=1, keepdims=True) / np.maximum(
        baseline_counts.sum(axis=1, keepdims=True), 1
    )
    smoothed = np.stack([counts, baseline_counts * scale]) + pseudo_count
    return np.log(smoothed).astype(np.float32).reshape(2, -1)
