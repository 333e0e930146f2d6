"""Find and remove benchmark passages in training documents.

Each task indexes its own documents, one shard at a time, and searches the index for the benchmark
phrases, so the search shuffles no document text. Words are runs of ASCII letters, digits and
non-ASCII characters; only A to Z are lowercased.
"""

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from schemaledger.distributed.scratch import materialize, materialize_with_metric
from schemaledger.llm import batches, fm_index, spans
from schemaledger.llm.batches import RaggedArray
from schemaledger.llm.documents import (
    DOC_KEY_TYPE,
    doc_key,
    unwrap_documents,
    wrap_documents,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_WORD_BYTE_TABLE = batches.build_byte_class_table(_WORD_BYTES)
_NON_WORD_BYTES = bytes(set(range(256)) - set(_WORD_BYTES))
_MAX_BATCH_BYTES = 2**20
_POSITION_TYPE = "struct<word: int, byte: int>"
_HITS_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, n_words long, spans array<struct<start: {_POSITION_TYPE}, end: {_POSITION_TYPE}>>,"
    " item_ids array<string>"
)


class ContaminationConfig(NamedTuple):
    """Contamination criteria and size limits for the search.

    A phrase is `window` consecutive words of a benchmark item, or all words of a shorter item. A
    document is contaminated if it has a hit and hits cover at least 1 / `one_in` of its words. Each
    index holds up to `shard_words` words. Phrases are broadcast in blocks of about `block_bytes`,
    and each block takes one pass over the documents.
    """

    window: int = 13
    one_in: int = 20
    shard_words: int = 2**20
    block_bytes: int = 64 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Search every document for every phrase of `benchmark` (`item_id`, `text`).

    Returns one row per row of `docs`: `doc_id`, `n_words`, `n_hit` (words covered by any match),
    `contaminated`, `item_ids` (items with a matching phrase, as sorted strings) and `spans` (the
    merged matches, with start and end offsets in both words and UTF-8 bytes).

    Null or empty texts have no words, in either input. Benchmark rows with the same id are one
    item, and a null id produces hits but is not listed. Duplicate documents each get a row, and
    other columns are ignored. An empty benchmark produces no hits.
    """
    classified = _classify_documents(docs, benchmark, config)
    exploded = classified.withColumn("row_no", explode(sequence(lit(1), "rows")))
    return exploded.select(
        "doc.doc_id", "n_words", "n_hit", "contaminated", "item_ids", "spans"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the `text` of the rest.

    Documents without a hit, including those with null text, are returned unchanged.
    """
    matched_docs = (
        _classify_documents(docs, benchmark, config)
        .filter("n_hit > 0")
        .select("doc", "contaminated", "spans")
    )
    retained = (
        wrap_documents(docs)
        .join(materialize(matched_docs), "doc", "left")
        .filter("contaminated IS NOT TRUE")
    )
    text = col("row.text")
    hit_spans = col("spans")
    return unwrap_documents(
        retained,
        text=when(hit_spans.isNull(), text).otherwise(_remove_spans(text, hit_spans)),
    )


def _remove_spans(text: Column, hit_spans: Column) -> Column:
    byte_spans = zip_with(
        hit_spans["start"]["byte"], hit_spans["end"]["byte"], spans.span
    )

    def extract_unmatched_segments(data: Column) -> Column:
        return transform(
            spans.complement(byte_spans, length(data)),
            lambda span: data.substr(
                span["start"] + 1, span["end"] - span["start"]
            ).cast("string"),
        )

    return array_join(spans.bind(text.cast("binary"), extract_unmatched_segments), "")


def _classify_documents(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the contamination result for each distinct `doc`; `rows` is its input row count."""
    if not 1 <= config.window <= config.shard_words <= fm_index.MAX_LENGTH:
        raise ValueError(
            f"need 1 <= window <= shard_words <= {fm_index.MAX_LENGTH}, not {config}"
        )
    phrases, total_bytes = materialize_with_metric(
        _extract_phrases(benchmark, config.window),
        F.sum(octet_length(concat_ws(" ", "phrase", "item_id"))),
    )
    num_blocks = (total_bytes or 0) // config.block_bytes + 1
    block_id = pmod(xxhash64("phrase", "item_id"), num_blocks)
    hits = [
        _search_phrase_block(docs, phrases.filter(block_id == i), config)
        for i in range(num_blocks)
    ]
    n_hit = expr(
        "aggregate(spans, 0L, (total, one) -> total + one.end.word - one.start.word)"
    )
    return (
        reduce(DataFrame.union, hits)
        .groupBy("doc", "n_words")
        .agg(
            expr(f"count(*) DIV {num_blocks}").alias("rows"),
            spans.merged(flatten(collect_set("spans"))).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated", expr(f"n_hit > 0 AND {config.one_in} * n_hit >= n_words")
        )
    )


def _extract_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)

    def build_ngrams(tokens: Column) -> Column:
        starts = sequence(lit(1), greatest(size(tokens) - window + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(tokens, start, window), " ")
        )

    phrase = explode(spans.bind(words, build_ngrams)).alias("phrase")
    item_id = col("item_id").cast("string").alias("item_id")
    return benchmark.select(item_id, phrase).filter("phrase != ''").distinct()


class _PhraseBlock(NamedTuple):
    """Distinct phrases encoded as vocabulary indices, with the ids of the items containing each."""

    vocabulary: pa.Array
    words: RaggedArray
    item_ids: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> "_PhraseBlock":
        grouped = table.group_by("phrase").aggregate([("item_id", "distinct")])
        phrases = pc.split_pattern(grouped["phrase"].combine_chunks(), " ")
        words = phrases.flatten().cast(pa.large_string()).dictionary_encode()
        offsets = batches.sizes_to_offsets(phrases.value_lengths().to_numpy())
        item_ids = grouped["item_id_distinct"].combine_chunks()
        return cls(
            words.dictionary, RaggedArray(words.indices.to_numpy(), offsets), item_ids
        )

    def occurrences(self, shard: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index a shard's words and return the phrase id and position of each match."""
        encoded = shard.dictionary_encode()
        symbols = (
            pc.index_in(self.vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
            + 1
        )
        index = fm_index.FmIndex(encoded.indices.to_numpy() + 1)
        return index.occurrences(
            RaggedArray(symbols[self.words.values], self.words.bounds)
        )


def _search_phrase_block(
    docs: DataFrame, phrases: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Find each document's hits for one phrase block, materialized before the next is collected."""
    broadcast_block = docs.sparkSession.sparkContext.broadcast(
        _PhraseBlock.of(phrases.toArrow())
    )

    def search_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_bytes(partition, _MAX_BATCH_BYTES):
            yield _find_batch_hits(batch, broadcast_block.value, config)

    texts = docs.select(doc_key(), col("text").alias("text"))
    hits = materialize(texts.mapInArrow(search_partition, _HITS_SCHEMA))
    broadcast_block.unpersist()
    return hits


def _find_batch_hits(
    batch: pa.RecordBatch, block: _PhraseBlock, config: ContaminationConfig
) -> pa.RecordBatch:
    data, byte_offsets = batches.concat_texts(batch["text"])
    start_bytes, end_bytes = batches.find_class_runs(data, _WORD_BYTE_TABLE)
    word_offsets = np.searchsorted(start_bytes, byte_offsets)
    word_data = data.lower().translate(None, _NON_WORD_BYTES)
    words = batches.split_at_offsets(
        word_data, batches.sizes_to_offsets(end_bytes - start_bytes)
    )

    # Shards overlap by `window - 1` words so that matches spanning a shard boundary are not missed.
    matches = [np.empty((2, 0), np.int64)]
    for offset in range(0, len(words), config.shard_words - config.window + 1):
        phrase_ids, positions = block.occurrences(
            words.slice(offset, config.shard_words)
        )
        matches.append(np.stack([positions + offset, phrase_ids]))
    starts, phrase_ids = np.unique(np.concatenate(matches, axis=1), axis=1)
    ends = starts + block.words.sizes[phrase_ids]
    rows = np.searchsorted(word_offsets, starts, side="right") - 1
    within_doc = ends <= word_offsets[rows + 1]
    rows, phrase_ids, starts, ends = np.stack([rows, phrase_ids, starts, ends])[
        :, within_doc
    ]

    item_ids = [set() for _ in range(len(batch))]
    hit_rows, hit_phrase_ids = np.unique(np.stack([rows, phrase_ids]), axis=1)
    for row, items in zip(
        hit_rows.tolist(), block.item_ids.take(hit_phrase_ids).to_pylist()
    ):
        item_ids[row].update(items)

    start_indices = np.flatnonzero(
        starts >= np.maximum.accumulate(np.append(0, ends))[:-1]
    )
    rows, starts, ends = (
        rows[start_indices],
        starts[start_indices],
        np.maximum.reduceat(ends, start_indices),
    )

    def to_doc_positions(word: np.ndarray, byte: np.ndarray) -> pa.Array:
        relative_offsets = np.stack(
            [word - word_offsets[rows], byte - byte_offsets[rows]]
        )
        return pa.StructArray.from_arrays(
            list(relative_offsets.astype(np.int32)), ["word", "byte"]
        )

    merged_spans = pa.StructArray.from_arrays(
        [
            to_doc_positions(starts, start_bytes[starts]),
            to_doc_positions(ends, end_bytes[ends - 1]),
        ],
        ["start", "end"],
    )
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    return pa.record_batch(
        {
            "doc": batch["doc"],
            "n_words": np.diff(word_offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, merged_spans),
            "item_ids": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        }
    )
