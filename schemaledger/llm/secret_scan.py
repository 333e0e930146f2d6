"""Detect keys and passwords in text using only DataFrame operations.

Three regex patterns produce the base spans. Other long tokens are tested for randomness within
their encoding, based on symbol uniformity, runs of digits, uppercase and lowercase letters, and
serial correlation between adjacent symbols.

Passing these tests is weak evidence for a short token, so the null hypothesis is reversed: the
token is assumed to be structured like an identifier or path, whose test statistics grow with the
square root of its length. The Benjamini-Hochberg procedure then controls the false discovery rate
across the corpus, stratified by encoding and length bucket.
"""

import operator
import re
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    exp,
    expr,
    floor,
    greatest,
    hypot,
    inline,
    lit,
    log10,
    log2,
    position,
    regexp_count,
    regexp_extract,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from schemaledger.distributed.scratch import materialize
from schemaledger.llm import spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_KEY = "[0-9a-f]{24,}"
_PLAIN_WORD_OR_NUMBER = "^(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)=*$"
_RUN_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
# Order matters: a token is assigned the first encoding whose alphabet contains all its symbols.
_ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "lower base32": string.ascii_lowercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "_-",
}
# The three z-scores of a random token are rarely this far from 0, regardless of token length.
_MAX_DEVIATION = 6.0
_GRID_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    min_chars: int = 20,
    effect: float = 0.9,
) -> DataFrame:
    """Return `doc_id` and `spans` for each input row, with spans sorted by start, then `KINDS`.

    Each span has a `kind` and `start` and `end` offsets in code points. Base spans are the leftmost
    non-overlapping matches of each kind and are always included. The `random` kind marks tokens of
    at least `min_chars` characters flagged by the tests; see `run_randomness_tests` for `effect`.
    The tests miss about one in seven random tokens at 20 characters, and one in fifty at 32.

    Null or empty text yields no spans. Null ids and duplicate rows are preserved, and other columns
    are ignored. Only counts are shuffled.
    """
    text = coalesce("text", lit(""))
    tokens = F.filter(
        spans.matches(text, f"[A-Za-z0-9+/_-]{{{min_chars},}}+={{0,2}}"),
        lambda token: ~token["value"].rlike(_PLAIN_WORD_OR_NUMBER),
    )
    scored = transform(tokens, lambda token: _score_candidate(token, effect))
    scanned = materialize(
        docs.select(
            "doc_id", _find_base_spans(text).alias("base"), scored.alias("tested")
        )
    )
    thresholds = _compute_fdr_thresholds(
        scanned.select(inline("tested")), false_discovery_rate
    )
    discoveries = F.filter(
        "tested",
        lambda token: token["evidence"] >= try_element_at(thresholds, token["stratum"]),
    )
    sorted_spans = spans.sort_spans(
        concat("base", discoveries["span"]),
        lambda span: [span["start"], spans.kind_sort_key(KINDS, span["kind"])],
    )
    return scanned.select("doc_id", sorted_spans.alias("spans"))


def run_randomness_tests(token: Column, effect: float = 0.9) -> Column:
    """Return a token's `encoding`, its `uniformity`, `runs` and `serial` z-scores, and `p_value`.

    `p_value` is an upper bound on the probability that a structured token scores this close to 0,
    assuming such tokens deviate by at least `effect * sqrt(length)`. It is 1 if the token matches
    no encoding.
    """

    def with_p_value(scores: Column) -> Column:
        # Clamp at 0, since fewer repeated symbols than expected is not evidence of structure.
        nonuniformity = greatest(scores["uniformity"], lit(0.0))
        deviation = hypot(nonuniformity, hypot(scores["runs"], scores["serial"]))
        probability = spans.bind(
            deviation - effect * sqrt(F.length(token)), _normal_cdf
        )
        p_value = when(deviation <= _MAX_DEVIATION, probability).otherwise(1.0)
        return scores.withField("p_value", p_value)

    def compute_z_scores(encoding: Column) -> Column:
        return struct(
            encoding["name"].alias("encoding"),
            _uniformity_z_score(token, encoding["alphabet"]).alias("uniformity"),
            _runs_z_score(token, encoding["two_alike"], encoding["three_alike"]).alias(
                "runs"
            ),
            _serial_correlation_z_score(token, encoding["alphabet"]).alias("serial"),
        )

    return spans.bind(
        spans.bind(_detect_encoding(token), compute_z_scores), with_p_value
    )


def _match_to_span(kind: str, match: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
    )


def _find_base_spans(text: Column) -> Column:
    def to_spans(kind: str, matches: Column) -> Column:
        return transform(matches, lambda match: _match_to_span(kind, match))

    # Most texts contain neither "=" nor ":", so they can skip the slowest regex.
    candidate_text = when(text.contains("=") | text.contains(":"), text).otherwise("")
    assignments = F.filter(
        spans.matches(candidate_text, _ASSIGNMENT),
        lambda m: F.length(regexp_extract(m["value"], _ASSIGNMENT, 2))
        >= _MIN_ASSIGNED_CHARS,
    )
    matches_by_kind = (
        assignments,
        spans.matches(text, _ACCESS_KEY),
        spans.matches(text, _HEX_KEY),
    )
    return concat(*map(to_spans, BASE_KINDS, matches_by_kind))


def _score_candidate(match: Column, effect: float) -> Column:
    """Return a token's `span`, `stratum` and `evidence` (-log10 of its p-value, in grid steps)."""

    def summarize(result: Column) -> Column:
        length_bucket = floor(2 * log2(match["end"] - match["start"]))
        neg_log_p = -log10(greatest(result["p_value"], lit(_MIN_P_VALUE)))
        return struct(
            _match_to_span("random", match).alias("span"),
            concat_ws(":", result["encoding"], length_bucket).alias("stratum"),
            floor(neg_log_p * _GRID_STEPS_PER_DECADE).alias("evidence"),
        )

    unpadded = replace(match["value"], lit("="))
    return spans.bind(
        spans.bind(unpadded, lambda token: run_randomness_tests(token, effect)),
        summarize,
    )


def _compute_fdr_thresholds(candidates: DataFrame, fdr: float) -> Column:
    """Map each stratum that has discoveries to its minimum significant `evidence`.

    P-values are rounded up to a grid, which keeps the procedure valid and the count table small.
    """
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("evidence")))
    p_value = F.pow(10, -col("evidence") / _GRID_STEPS_PER_DECADE)
    thresholds = (
        candidates.groupBy("stratum", "evidence")
        .count()
        .withColumn(
            "passes", p_value * F.sum("count").over(stratum_window) <= fdr * rank
        )
        .filter("passes")
        .groupBy("stratum")
        .min("evidence")
    )
    entries = [lit(value) for row in thresholds.collect() for value in row]
    return create_map(*entries).cast("map<string, long>")


def _detect_encoding(token: Column) -> Column:
    """Return the `name` and `alphabet` of the token's encoding, with its run probabilities.

    `two_alike` and `three_alike` are the probabilities that two or three random symbols belong to
    the same character class.
    """

    def match_encoding(name: str, alphabet: str) -> Column:
        probs = [
            len(re.findall(pattern, alphabet)) / len(alphabet)
            for pattern in _RUN_CLASSES
        ]
        p_two_same, p_three_same = (
            sum(prob**power for prob in probs) for power in (2, 3)
        )
        return when(
            token.rlike(f"^[{alphabet}]{{3,}}+$"),
            expr(
                f"struct('{name}' AS name, '{alphabet}' AS alphabet,"
                f" {p_two_same}D AS two_alike, {p_three_same}D AS three_alike)"
            ),
        )

    return coalesce(*(match_encoding(*entry) for entry in _ALPHABETS.items()))


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    """Standardize Pearson's chi-squared of the symbol counts by its exact mean and variance."""
    length = F.length(token).cast("double")
    base = F.length(alphabet)
    sum_of_squares = aggregate(
        split(alphabet, ""),
        lit(0.0),
        lambda acc, symbol: acc + F.pow(length - F.length(replace(token, symbol)), 2),
    )
    chi_squared = base * try_divide(sum_of_squares, length) - length
    return (chi_squared - (base - 1)) / sqrt(
        2 * (base - 1) * try_divide(length - 1, length)
    )


def _runs_z_score(token: Column, p_two_same: Column, p_three_same: Column) -> Column:
    """Standardize the number of character-class runs by its exact mean and variance."""
    n_pairs = F.length(token) - 1
    runs = regexp_count(token, lit("|".join(f"{pattern}+" for pattern in _RUN_CLASSES)))
    variance = n_pairs * p_two_same * (1 - p_two_same) + 2 * (n_pairs - 1) * (
        p_three_same - p_two_same**2
    )
    return (runs - 1 - n_pairs * (1 - p_two_same)) / sqrt(variance)


def _serial_correlation_z_score(token: Column, alphabet: Column) -> Column:
    """Return the lag-1 autocorrelation of symbol values times the square root of the pair count."""
    base = F.length(alphabet)
    n_pairs = F.length(token) - 1

    def sum_lag_products(centred: Column) -> Column:
        shifted = F.slice(centred, 2, size(centred))
        products = array_compact(zip_with(centred, shifted, operator.mul))
        return aggregate(products, lit(0.0), operator.add)

    values = transform(
        split(token, ""), lambda ch: position(ch, alphabet) - (base + 1) / 2
    )
    return spans.bind(values, sum_lag_products) / (
        (base * base - 1) / 12 * sqrt(n_pairs)
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the normal CDF (Börjesson and Sundberg), within 0.3% relative tail error."""
    abs_z = F.abs(z)
    tail = exp(-z * z / 2) / (2.506628 * (0.661 * abs_z + 0.339 * sqrt(z * z + 5.51)))
    return when(z < 0, tail).otherwise(1 - tail)
