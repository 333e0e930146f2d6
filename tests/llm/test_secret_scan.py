"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import random
import re
import string
from hashlib import sha256

from pyspark.sql.functions import col

from schemaledger.llm import queries
from schemaledger.llm.secret_scan import find_secrets, run_randomness_tests
from tests.llm.texts import to_multiset

BASE62 = string.ascii_letters + string.digits
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
STRUCTURED_TOKENS = [
    "getUserAccountBalanceFromDatabase",
    "AbstractSingletonProxyFactoryBean",
    "src/main/java/org/example/service",
    "this_is_a_long_snake_case_name",
    "Donaudampfschifffahrtsgesellschaft",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "MAX_CONNECTION_POOL_SIZE_LIMIT",
    "2024-01-15T10-30-00-backup-final",
    "-" * 40,
]


def reference_report(text):
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return *counts, sha256(serialized_spans.encode()).hexdigest()


def test_base_spans_match_reference_regexes(spark, make_docs, out):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "😀",
        "\n",
    ]
    fragments += ["ABCD1234", "0123abcdef12", "x"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(400)
    ]
    rows += [(500, None), (None, "token:token:abcdefg"), (501, "f" * 300_000), rows[1]]
    rows += [(502, "é secret = 0123abcdef120123abcdef12 " * 3000)]
    make_docs(rows).write.parquet(f"{out}/documents.parquet")
    report = queries.secret_report(spark, out).collect()
    assert to_multiset(row[:5] for row in report) == to_multiset(
        (n, *reference_report(text)) for n, text in rows
    )
    assert all(row.spans.count("hex:") == row.n_hex for row in report)


def test_detects_random_tokens_and_ignores_structured_tokens(make_docs):
    rng = random.Random(2)
    alphabets = [
        BASE62,
        BASE62 + "+/",
        BASE62 + "_-",
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(a, k=n)) for a in alphabets for n in (28, 40, 64, 300) * 10
    ]
    secrets_df = find_secrets(
        make_docs(enumerate(f"é, {token} here" for token in STRUCTURED_TOKENS + keys))
    )
    spans = [row.spans for row in secrets_df.orderBy("doc_id").collect()]
    assert not any(spans[: len(STRUCTURED_TOKENS)])
    hits = [
        doc_spans == [("random", 3, 3 + len(key))]
        for doc_spans, key in zip(spans[-len(keys) :], keys)
    ]
    assert sum(hits) >= 0.96 * len(keys)


def test_suppresses_weak_detections_among_many_benign_tokens_of_same_length(make_docs):
    def get_detected_lengths(tokens: list[str]) -> list[int]:
        result = find_secrets(make_docs(enumerate(tokens))).collect()
        return [len(tokens[row.doc_id]) for row in result if row.spans]

    rng = random.Random(3)
    keys = ["".join(rng.choices(BASE62, k=size)) for size in (20, 64) * 40]
    baseline = get_detected_lengths(keys)
    with_benign = get_detected_lengths(keys + ["getCustomerReference"] * 2000)
    assert baseline.count(20) >= 28 and with_benign.count(20) <= baseline.count(20) / 2
    assert baseline.count(64) == with_benign.count(64) == 40


def test_random_token_scores_have_zero_mean_and_unit_variance(spark):
    rng = random.Random(4)
    tokens = [
        ("".join(rng.choices(a, k=80)),) for a in (BASE62, "0123456789abcdef") * 500
    ]
    tokens_df = spark.createDataFrame(tokens, "token string")
    scores_df = tokens_df.select(
        run_randomness_tests(col("token")).alias("tests")
    ).select("tests.*")
    by_encoding = scores_df.toPandas().groupby("encoding")[
        ["uniformity", "runs", "serial"]
    ]
    assert set(by_encoding.groups) == {"base62", "hex"}
    assert (by_encoding.mean().abs() < 0.15).all(axis=None)
    assert ((by_encoding.std() - 1).abs() < 0.15).all(axis=None)


def test_handles_empty_input(make_docs):
    assert find_secrets(make_docs([])).collect() == []
