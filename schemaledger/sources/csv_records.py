"""CSV parser that isolates malformed records so they do not affect the rest of the file.

Files have a header, with columns in any order, and use RFC 4180 quoting with LF or CRLF line
endings. An empty field is null and `""` is the empty string. Spark's multiline reader lets an
unclosed quote consume subsequent records and rewrites line endings inside values, so this module
reads files line by line and concatenates lines only when they form a complete record. Only lines
that may belong to a multiline record are shuffled, so no task has to hold an entire file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    first,
    get,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from schemaledger.distributed.joins import (
    disable_broadcast,
    bloom_prefilter,
    size_aware_join,
    bloom_anti_join,
)
from schemaledger.distributed.scratch import materialize, materialize_counted
from schemaledger.functions.aggregates import collect_ordered

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\n]*+)'
_CLOSING_QUOTE_PATTERN = r'^(?:[^"]++|"")*+"(?:,|\r?\z)'
_BLOCK_KEY = ["file_no", "block"]
_LINE_KEY = ["file_no", "line_no"]
_SPAN_KEY = ["file_no", "first_line", "last_line"]


def parse_csv(text_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV records from files read as text with LF as the line separator.

    Adds `file_name` and `unparsed` columns. `unparsed` holds the raw text of any record that does
    not match its file's header or the schema, and of every record whose header is missing a column.
    """
    lines_df = _number_lines(text_df)
    header_names = split(regexp_replace(lower("line"), r'["\s]', ""), ",")
    headers_df = lines_df.filter("line_no = 1").select(
        "file_no", "file_name", header_names.alias("header")
    )
    headers_df, file_count = materialize_counted(headers_df)

    def with_header(df: DataFrame) -> DataFrame:
        return size_aware_join(df, headers_df, file_count, ["file_no"], "inner")

    body_df = lines_df.filter("line_no > 1")
    string_column_count = sum(
        isinstance(field.dataType, StringType) for field in schema
    )
    span_lines_df = _join_span_lines(body_df, _find_multiline_spans(body_df))
    outlines_df = with_header(_build_span_outlines(span_lines_df, string_column_count))
    valid_spans_df = materialize(
        outlines_df.filter(_split_fields(col("outline")).isNotNull()).select(*_SPAN_KEY)
    )
    records_df = _assemble_records(
        body_df,
        span_lines_df.join(
            disable_broadcast(_drop_overlapping_spans(valid_spans_df)), _SPAN_KEY
        ),
    )
    records_df = with_header(records_df.filter("record NOT IN ('', '\\r')"))
    records_df = records_df.withColumn("fields", _split_fields(col("record")))

    def extract_field(name: str) -> Column:
        raw = get("fields", array_position("header", name).cast("int") - 1)
        unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
        return when(raw.startswith('"'), unquoted).when(raw != "", raw)

    typed_columns = {
        field.name: col(field.name).try_cast(field.dataType) for field in schema
    }
    cast_failures = array(
        *((col(name) != "") & value.isNull() for name, value in typed_columns.items())
    )
    missing_columns = array_except(lit(schema.names), "header")
    is_malformed = (
        isnull("fields")
        | (size(missing_columns) > 0)
        | array_contains(cast_failures, True)
    )
    return records_df.withColumns(
        {name: extract_field(name) for name in typed_columns}
    ).select(
        *(value.alias(name) for name, value in typed_columns.items()),
        when(is_malformed, col("record")).alias("unparsed"),
        "file_name",
    )


def _split_fields(record: Column) -> Column:
    """Split a record into still-quoted fields; null if malformed or not the size of `header`."""
    terminated = regexp_replace(concat(record, lit(",")), r"\r,\z", ",")
    fields = regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1)
    is_well_formed = terminated.rlike(rf"^(?:{_FIELD_PATTERN},)++\z")
    return when(is_well_formed & (size(fields) == size("header")), fields)


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Return each `line` with its `file_no`, `line_no` and an `is_odd` flag for its quote count.

    Lines are numbered within each input split (`block`), then offset by the line counts of the
    preceding splits. Splits can differ between scans, so the numbered lines are materialized.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    lines_df = materialize(
        text_df.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("id"),
            col("value").alias("line"),
            (quote_count % 2 == 1).alias("is_odd"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("size"),
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    offsets_df = blocks_df.select(
        "file_name",
        "block",
        first("first_id").over(cumulative_window).alias("file_no"),
        (F.sum("size").over(cumulative_window) - col("last_id")).alias("shift"),
    )
    joined_df = size_aware_join(
        lines_df, *materialize_counted(offsets_df), ["file_name", "block"], "inner"
    )
    return joined_df.withColumn("line_no", col("id") + col("shift"))


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return the `first_line` and `last_line` of each candidate multiline record.

    A candidate runs from a line with an odd number of quotes to the next such line, which must
    start with the remainder of a quoted value.
    """
    marker = struct(
        "line_no", col("line").rlike(_CLOSING_QUOTE_PATTERN).alias("closes")
    )
    markers_df = materialize(
        lines_df.filter("is_odd").select(*_BLOCK_KEY, marker.alias("mark"))
    )
    first_markers_df = markers_df.groupBy(*_BLOCK_KEY).agg(F.min("mark").alias("mark"))
    file_window = Window.partitionBy("file_no").orderBy("block")
    next_block_markers_df = first_markers_df.select(
        *_BLOCK_KEY, lead("mark").over(file_window).alias("mark")
    ).dropna()
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("mark.line_no")
    return (
        markers_df.union(next_block_markers_df)
        .withColumn("next", lead("mark").over(block_window))
        .filter("next.closes")
        .selectExpr(
            "file_no", "mark.line_no AS first_line", "next.line_no AS last_line"
        )
    )


def _join_span_lines(lines_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Join each span to its lines, exploding line numbers in pages to bound the array size."""
    pages_df = spans_df.selectExpr(
        "*", "explode(sequence(first_line, last_line, 1024)) AS page"
    )
    line_no_expr = "explode(sequence(page, least(page + 1023, last_line))) AS line_no"
    line_keys_df, key_count = materialize_counted(
        pages_df.selectExpr(*_SPAN_KEY, line_no_expr)
    )
    candidates_df = bloom_prefilter(
        lines_df.select(*_LINE_KEY, "line"),
        _LINE_KEY,
        line_keys_df.select(*_LINE_KEY),
        key_count,
    )
    return materialize(candidates_df.join(disable_broadcast(line_keys_df), _LINE_KEY))


def _build_span_outlines(
    span_lines_df: DataFrame, string_column_count: int
) -> DataFrame:
    """Build each span's `outline` by concatenating the lines where a quote opens or closes.

    Only these lines determine whether the span is a valid record, and a valid record has at most
    `string_column_count + 1` of them.
    """
    quote_lines_df = span_lines_df.filter(replace("line", lit('""')).contains('"'))
    row_number = F.row_number().over(Window.partitionBy(*_SPAN_KEY).orderBy("line_no"))
    return (
        quote_lines_df.withColumn("place", row_number)
        .filter(col("place") <= string_column_count + 1)
        .groupBy(*_SPAN_KEY)
        .agg(_concat_lines().alias("outline"), F.max("line_no").alias("reached"))
        .filter("reached = last_line")
    )


def _drop_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Drop spans that end on the first line of another span.

    A truncated record can appear to end on the line where a valid one starts. The later span takes
    precedence, unless it also overlaps a subsequent span.
    """
    next_spans_df = disable_broadcast(
        spans_df.toDF("file_no", "last_line", "rival_end")
    )
    second_next_spans_df = disable_broadcast(
        spans_df.toDF("file_no", "rival_end", "next_end")
    )
    return (
        spans_df.join(next_spans_df, ["file_no", "last_line"], "left")
        .withColumn("has_rival", isnotnull("rival_end"))
        # Fill null join keys to avoid skew: they would all be shuffled to the same partition.
        .withColumn("rival_end", coalesce("rival_end", "last_line"))
        .join(second_next_spans_df, ["file_no", "rival_end"], "left")
        .filter("NOT has_rival OR next_end IS NOT NULL")
        .select(*_SPAN_KEY)
    )


def _assemble_records(lines_df: DataFrame, span_lines_df: DataFrame) -> DataFrame:
    """Return each `record` with its `file_no`; lines outside any span are single-line records."""
    record_ends_df = span_lines_df.groupBy(*_LINE_KEY, "line").agg(
        F.max("last_line").alias("record_end")
    )
    record_lines_df, line_count = materialize_counted(record_ends_df)
    multiline_df = record_lines_df.groupBy("file_no", "record_end").agg(
        _concat_lines().alias("record")
    )
    single_line_df = bloom_anti_join(
        lines_df.select(*_LINE_KEY, "line"),
        record_lines_df.select(*_LINE_KEY),
        line_count,
    )
    return single_line_df.selectExpr("file_no", "line AS record").union(
        multiline_df.drop("record_end")
    )


def _concat_lines() -> Column:
    return array_join(collect_ordered("line", ["line_no"]), "\n")
