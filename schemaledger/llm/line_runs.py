"""Deduplication of repeated runs of lines, using only DataFrame operations.

Documents are encoded as sequences of line ids. The LCP intervals of their suffix array identify the
repeated runs, and all but the first occurrence in each interval are removed. A unique line cannot
be part of a repeat, so it acts as a separator between strings and needs no suffix of its own.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    btrim,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
)

from schemaledger.distributed.joins import lookup_join, disable_broadcast
from schemaledger.distributed.scratch import materialize, materialize_and_clean_up
from schemaledger.llm import spans
from schemaledger.llm.documents import doc_key, unwrap_documents, wrap_documents
from schemaledger.llm.suffix_array import find_lcp_intervals, build_suffix_array

_LINE_HASH_COLUMNS = ["high_hash", "low_hash"]
_WORD_PATTERN = r"[\p{L}\p{N}]\S*"


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 50,
    min_docs: int = 20,
    min_words: int = 3,
) -> DataFrame:
    """Remove long or common runs of lines that duplicate a run starting at an earlier position.

    A run is long if it has at least `min_lines` lines or `min_chars` characters. A shorter run is
    common if it has at least `min_words` words and appears in at least `min_docs` documents, such
    as a copyright notice. Other short runs are kept, since lines like "Yes." or a closing brace
    recur by chance.

    Occurrences are ordered by `doc_id`, then by position in the document. Lines are compared after
    trimming spaces, tabs and carriage returns. Blank lines are ignored when matching, and are
    removed only when they fall inside a removed run.

    Returns all input rows and columns with `text` deduplicated, plus `removed_runs` (the maximal
    removed spans, as zero-based line numbers) and `n_removed_lines`, which overwrite any existing
    columns with those names. Null and empty texts are unchanged. Null ids sort first, and texts
    that share an id are ordered by their hash. Rows with the same id and text are treated as one
    document and get the same result.
    """
    if min_lines < 1:
        raise ValueError(f"min_lines must be positive, not {min_lines}")
    duplicate_runs = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_duplicate_runs(docs, min_lines, min_chars, min_docs, min_words),
    )

    text = col("row.text")
    deduplicated = spans.bind(
        split(text, "\n"), lambda lines: _remove_line_runs(lines, col("runs"))
    )
    unchanged = struct(
        text, array().cast("array<struct<start: int, end: int>>").alias("runs")
    )
    result = when(col("runs").isNull(), unchanged).otherwise(deduplicated)
    joined_df = wrap_documents(docs).join(
        disable_broadcast(duplicate_runs), "doc", "left"
    )
    result_df = joined_df.select("row", inline(array(result)))
    n_removed = aggregate(
        "runs", lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    return unwrap_documents(
        result_df,
        text=col("text"),
        removed_runs=col("runs"),
        n_removed_lines=n_removed.cast("long"),
    )


def _find_duplicate_runs(
    docs: DataFrame, min_lines: int, min_chars: int, min_docs: int, min_words: int
) -> DataFrame:
    """Return each `doc` with lines to remove, and its `runs` as spans over its non-blank lines."""
    suffixes = build_suffix_array(
        _find_repeated_lines(docs, min_lines, min_chars, min_words)
    )
    is_long = col("shared") >= col("lines_needed")
    is_common = (col("shared") >= col("lines_for_words")) & (col("n_docs") >= min_docs)
    duplicates = find_lcp_intervals(suffixes, min_lines).filter(
        (is_long | is_common) & expr("struct(doc, pos) != first")
    )
    run = spans.span(col("pos"), col("pos") + col("shared"))
    return duplicates.groupBy("doc").agg(spans.merged(collect_set(run)).alias("runs"))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _find_repeated_lines(
    docs: DataFrame, min_lines: int, min_chars: int, min_words: int
) -> DataFrame:
    """Return every occurrence of a repeated line, with its line id as `symbol`.

    `pos` is the index among the document's non-blank lines. A run starting there needs
    `lines_needed` lines to be long, and `lines_for_words` lines to either be long or have
    `min_words` words.
    """
    non_blank_lines = array_remove(transform(split("text", "\n"), _trim_line), "")
    # Skip the word count for lines that already meet `min_chars` on their own.
    n_words = when(length("line") < min_chars, regexp_count("line", lit(_WORD_PATTERN)))
    lines = materialize(
        docs.select(doc_key(), "text")
        .select("doc", posexplode(non_blank_lines).alias("pos", "line"))
        .withColumn("n_words", n_words.otherwise(min_words))
        .selectExpr(
            "doc",
            "pos",
            "xxhash64(1, line) AS high_hash",
            "xxhash64(2, line) AS low_hash",
            "length(line) AS n_chars",
            "n_words",
        )
    )
    line_ids = (
        lines.groupBy(*_LINE_HASH_COLUMNS)
        .count()
        .filter("count > 1")
        .sortWithinPartitions(*_LINE_HASH_COLUMNS)
        .select(*_LINE_HASH_COLUMNS, monotonically_increasing_id().alias("symbol"))
    )
    repeated_lines = lookup_join(
        lines, materialize(line_ids), _LINE_HASH_COLUMNS, "inner"
    )
    doc_window = Window.partitionBy("doc").orderBy("pos")

    def count_lines_to_reach(size_col: str, threshold: int) -> Column:
        below_threshold = (
            (
                F.sum(size_col).over(doc_window.rowsBetween(0, lookahead)) < threshold
            ).cast("int")
            for lookahead in range(min_lines - 1)
        )
        return sum(below_threshold, lit(1))

    distinct_occurrences = (
        repeated_lines.drop(*_LINE_HASH_COLUMNS).repartition("doc").distinct()
    )
    return distinct_occurrences.select(
        "doc",
        "pos",
        "symbol",
        count_lines_to_reach("n_chars", min_chars).alias("lines_needed"),
        count_lines_to_reach("n_words", min_words).alias("lines_for_words"),
    )


def _remove_line_runs(lines: Column, runs: Column) -> Column:
    """Remove `runs`, given as spans over the non-blank lines.

    Returns a struct of the remaining `text` and the removed `runs` as spans over all lines.
    """

    def to_line_spans(line_numbers: Column) -> Column:
        return transform(
            runs,
            lambda run: spans.span(
                line_numbers[run["start"]], line_numbers[run["end"] - 1] + 1
            ),
        )

    def remove_spans(removed_spans: Column) -> Column:
        retained_slices = transform(
            spans.complement(removed_spans, size(lines)),
            lambda span: F.slice(lines, span["start"] + 1, span["end"] - span["start"]),
        )
        return struct(
            array_join(flatten(retained_slices), "\n").alias("text"),
            removed_spans.alias("runs"),
        )

    non_blank_indices = array_compact(
        transform(lines, lambda line, i: when(_trim_line(line) != "", i))
    )
    return spans.bind(spans.bind(non_blank_indices, to_line_spans), remove_spans)
