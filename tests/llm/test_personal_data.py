"""Tests for PII detection. All names, numbers and addresses are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from schemaledger.llm import queries
from schemaledger.llm.personal_data import estimate_reliabilities, find_personal_data
from tests.llm.texts import to_multiset


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    weighted = (
        digit * (1 + n % 2) for n, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(text):
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in RULES.items()
    ]
    return (
        *map(len, spans_by_kind),
        sha256(",".join(sum(spans_by_kind, [])).encode()).hexdigest(),
    )


def test_base_spans_match_reference_regexes(spark, make_docs, out):
    rng = random.Random(1)
    fragments = [
        *"..  @-+(_😀\n0",
        "ab",
        "a@b.c",
        "4111",
        "1111",
        "25",
        "1.2.",
        "256",
        "0007",
        "+1 ",
    ]
    fragments += ["4111 1111 1111 1111", "9" * 12]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(50)))) for n in range(600)
    ]
    rows += [(700, None), (None, "a@b.c_d@e.f"), (701, "é 10.0.0.1, " * 5000), rows[1]]
    pathological_rows = [
        (800, "1" * 200_000),
        (801, "a" * 200_000 + " @"),
        (802, "1-" * 100_000),
    ]
    make_docs(rows + pathological_rows).write.parquet(f"{out}/documents.parquet")
    report = queries.personal_data_report(spark, out).collect()
    expected = [(n, *reference_report(text)) for n, text in rows]
    expected += [(n, *reference_report("")) for n, _ in pathological_rows]
    assert to_multiset(row[:6] for row in report) == to_multiset(expected)
    assert all(row.spans.count("card:") >= row.n_card for row in report)


def test_classifier_detects_pii_spans_without_false_positives(make_docs):
    cases = {
        "Please contact Maria Schneider today.": ["Maria Schneider"],
        "Dear Xavi Quonk, thanks.": ["Xavi Quonk"],
        "She lives at 12 Elm Street now.": ["12 Elm Street"],
        "Call me on (415) 555-0132.": ["(415) 555-0132"],
        "Call +1 (415) 555-0132.": ["+1 (415) 555-0132"],
        "His SSN is 078-05-1120.": ["078-05-1120"],
        "He was born on 1984-03-07.": ["1984-03-07"],
        "My card: 4111 1111 1111 1112": ["4111 1111 1111 1112"],
        "It was released 1984-03-07 in the Blue Mountains.": [],
        "See order 9123456789012345 and part 123-45-6789.": [],
        "The Johnson Institute runs version 300.1.2.3.": [],
    }
    texts = list(cases)
    result = find_personal_data(make_docs(enumerate(texts))).collect()
    assert {
        texts[n]: [texts[n][s.start : s.end] for s in spans] for n, spans in result
    } == cases


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    estimate, _ = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimate == pytest.approx(reliabilities, abs=0.02)


def test_handles_empty_input(make_docs):
    assert find_personal_data(make_docs([])).collect() == []
