"""Personal data (PII) detection by weak supervision (Ratner et al., 2016); text stays in DataFrames.

1. High-recall patterns extract candidate spans, and regex, gazetteer and context labelers vote on
   them.
2. Expectation-maximisation estimates each labeler's reliability from inter-labeler agreement, which
   turns the votes into probabilistic labels.
3. A logistic regression per entity kind is trained on those labels, using the votes and features of
   the span and its context, and makes the final prediction.

Both models are fitted on counts aggregated over the whole corpus. All features are categorical, so
the number of counts is bounded regardless of corpus size, and only the counts reach the driver.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    exp,
    expr,
    inline,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from schemaledger.distributed.scratch import materialize
from schemaledger.llm import spans
from schemaledger.llm.labelers import ENTITY_KINDS, LABELERS, compute_labeler_votes

BASE_KINDS = tuple(name for name, kind in ENTITY_KINDS.items() if kind.is_valid)

# Every feature is -1, 0 or 1: the labeler votes, then span length, left context and right context.
_NUM_FEATURE_LEVELS = 3
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
_RELIABILITY_RANGE = 0.55, 0.99
# The patterns favour recall, so a candidate on which all labelers abstain is rarely personal data.
_ALL_ABSTAIN_LABEL = 0.02
_RIDGE_PENALTY = 0.01
_MAX_STEPS, _TOLERANCE = 200, 1e-8


class SpanModel(NamedTuple):
    """Estimated accuracy per labeler, and weights of the one-hot features per entity kind."""

    reliabilities: dict[str, float]
    weights: dict[str, list[float]]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is personal data, or null for an unseen kind."""
        entries = (
            f"'{kind}', array({', '.join(f'{weight}D' for weight in weights)})"
            for kind, weights in self.weights.items()
        )
        weights_by_kind = expr(f"map({', '.join(entries)})").cast(
            "map<string, array<double>>"
        )
        weights = try_element_at(weights_by_kind, candidate["kind"])
        features = candidate["features"]
        terms = transform(
            features, lambda value, i: weights[i * _NUM_FEATURE_LEVELS + value + 1]
        )
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def find_personal_data(docs: DataFrame, threshold: float = 0.52) -> DataFrame:
    """Return `doc_id` and `spans` per input row, with spans in `ENTITY_KINDS` order, then by start.

    A span has a `kind`, a `start` and `end` in code points, `is_base` and the classifier's
    `probability`. Base spans are the leftmost non-overlapping matches of `BASE_KINDS` that pass
    validation, and are always kept. Other candidates are kept if their probability is at least
    `threshold`; the default is just high enough to exclude tied votes.

    Null or empty text has no spans. Null ids and duplicate rows pass through, and other columns
    are ignored. Only counts are shuffled.
    """
    candidates_df = materialize(candidates(docs))
    model = fit(candidates_df)
    scored_spans = transform(
        "candidates",
        lambda span: span.withField(
            "is_base", span["features"][LABELERS.index("validity")] == 1
        )
        .withField("probability", model.probability(span))
        .dropFields("features"),
    )
    accepted_spans = F.filter(
        scored_spans, lambda span: span["is_base"] | (span["probability"] >= threshold)
    )
    return candidates_df.select("doc_id", accepted_spans.alias("spans"))


def candidates(docs: DataFrame) -> DataFrame:
    """Return each `doc_id` with `candidates`, an array of spans with `kind` and `features`."""
    prefilters = list(dict.fromkeys(kind.needs for kind in ENTITY_KINDS.values()))

    def extract_candidates(kind_name: str, prefilter_hits: Column) -> Column:
        kind = ENTITY_KINDS[kind_name]
        text = when(
            prefilter_hits[prefilters.index(kind.needs)], col("text")
        ).otherwise("")
        return transform(
            spans.matches(text, kind.pattern),
            lambda match: struct(
                lit(kind_name).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                array(
                    *compute_labeler_votes(kind, match), *_span_context_features(match)
                ).alias("features"),
            ),
        )

    candidate_spans = spans.bind(
        array(*map(col("text").rlike, prefilters)),
        lambda prefilter_hits: concat(
            *(extract_candidates(name, prefilter_hits) for name in ENTITY_KINDS)
        ),
    )
    return docs.select("doc_id", candidate_spans.alias("candidates"))


def fit(candidates_df: DataFrame) -> SpanModel:
    """Fit the labeler reliabilities and per-kind classifiers on the `candidates` column."""
    counts_df = (
        candidates_df.select(inline("candidates")).groupBy("kind", "features").count()
    )
    count_rows = sorted(counts_df.collect())
    if not count_rows:
        return SpanModel(dict.fromkeys(LABELERS, _PRIOR_RELIABILITY), {})
    kinds, features, counts = map(np.array, zip(*count_rows))
    reliabilities, labels = estimate_reliabilities(features[:, : len(LABELERS)], counts)
    design_matrix = np.eye(_NUM_FEATURE_LEVELS)[features + 1].reshape(
        len(count_rows), -1
    )
    weights = {
        kind: _fit_logistic_regression(
            design_matrix, labels, counts * (kinds == kind)
        ).tolist()
        for kind in np.unique(kinds).tolist()
    }
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist())), weights)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler reliabilities and each vote pattern's label by expectation-maximisation.

    Assumes that labelers make independent errors and are better than chance. A prior keeps the
    reliability of a labeler that rarely votes close to its initial value.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    # A single vote carries no information about its labeler, and would only slow convergence.
    overlap_counts = counts * (np.abs(votes).sum(axis=1) > 1)
    for _ in range(_MAX_STEPS):
        labels = _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        correct_votes = (overlap_counts * labels) @ (votes == 1) + (
            overlap_counts * (1 - labels)
        ) @ (votes == -1)
        total_votes = overlap_counts @ np.abs(votes)
        estimate = (correct_votes + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            total_votes + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(estimate, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities, np.where(votes.any(axis=1), labels, _ALL_ABSTAIN_LABEL)


def _span_context_features(match: Column) -> list[Column]:
    """Encode span length and whether each side adjoins other text (-1) or a delimiter (1)."""

    def encode_boundary(
        context: Column, adjacent_pattern: str, delimiter_pattern: str
    ) -> Column:
        return (
            when(context.rlike(adjacent_pattern), -1)
            .when(context.rlike(delimiter_pattern), 1)
            .otherwise(0)
        )

    length = match["end"] - match["start"]
    return [
        when(length < 10, -1).when(length > 20, 1).otherwise(0),
        encode_boundary(match["before"], r"[\w/#]\z", r"[:=<(]\s*\z"),
        encode_boundary(match["after"], r"^[\w/]", r"^[,.;>)]"),
    ]


def _fit_logistic_regression(
    design_matrix: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized weights to soft labels, using Newton steps of at most 1 per weight."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (counts * (labels - predicted)) - _RIDGE_PENALTY * weights
        )
        hessian = (
            design_matrix.T * (counts * predicted * (1 - predicted))
        ) @ design_matrix
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
