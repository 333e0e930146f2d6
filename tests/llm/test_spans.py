import random
import re

from pyspark.sql.functions import col, desc

from schemaledger.llm import spans
from schemaledger.llm.numbering import with_row_number
from tests.builders import configured


def test_match_offsets_use_code_points_across_scan_chunks(spark):
    texts = ["", "none", "1", "😀é 12 x345", " 😀7" * 256, "ß42 " * 700]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, actual in df.select(
        "text", spans.matches(col("text"), "[0-9]+")
    ).collect():
        expected = [(*match.span(), match[0]) for match in re.finditer("[0-9]+", text)]
        assert [span[:3] for span in actual] == expected


def test_merged_spans_preserve_coverage_and_are_not_overlapping_or_adjacent(spark):
    rng = random.Random(1)
    span_lists = [
        [(start := rng.randrange(3000), start + rng.randint(1, 9)) for _ in range(size)]
        for size in (0, 1, 30, 900)
    ]
    df = spark.createDataFrame(
        zip(span_lists), "spans array<struct<start: int, end: int>>"
    )
    for input_spans, merged_spans in df.select(
        "spans", spans.merged(col("spans"))
    ).collect():
        assert [n for span in merged_spans for n in range(*span)] == sorted(
            {n for span in input_spans for n in range(*span)}
        )
        assert all(
            prev.end < curr.start for prev, curr in zip(merged_spans, merged_spans[1:])
        )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = with_row_number(spark.range(500), [desc("id")], "number").collect()
    assert dict(rows) == {n: 499 - n for n in range(500)}
