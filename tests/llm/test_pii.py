"""Test PII detection against reference regexes, and test the label model. All PII here is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from granary.llm.pii import (
    LABELERS,
    estimate_reliabilities,
    find_candidates,
    detect_pii,
)
from granary.llm.queries import personal_data
from tests.comparison import assert_same_rows
from tests.inputs import read_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    uses_python_udf,
)


def extract_digits(span):
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_card(span):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(span)))
    )
    return 13 <= len(extract_digits(span)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_pii_spans(text):
    if not re.search("[0-9@]", text or ""):
        return []
    candidates = (
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, is_valid, match in candidates
        if is_valid(match[0])
    ]


def test_rule_based_spans_equal_validated_regex_matches(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "0255",
        "256",
        "9.8.7",
        "4111 1111 1111 1111",
        "🌾",
        "é",
    ]
    rows = [
        *((i, "".join(rng.choices(fragments, k=40))) for i in range(300)),
        (
            400,
            "a@b.c_d@e.f, 000000000000000000000001.2.3.4.5.6.7.8 and +49 (30) 1234-5678.",
        ),
        (401, f"{LONG_TEXT} 🌾 last@example.org"),
        (402, "1 " * 30_000 + "a@" + "b." * 30_000),
        (403, "twice@example.org"),
        (403, "twice@example.org"),
        (None, "nobody@example.org"),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, rows)
    pii_df = detect_pii(docs)
    actual = (
        (
            row.doc_id,
            ",".join(
                f"{s.kind}:{s.start}:{s.end}"
                for s in row.spans
                if s.kind in REFERENCE_RULES
            ),
        )
        for row in pii_df.collect()
    )
    assert_same_rows(
        actual, ((doc_id, ",".join(reference_pii_spans(text))) for doc_id, text in rows)
    )
    assert not uses_python_udf(pii_df) and not uses_python_udf(find_candidates(docs))


def test_classifier_adds_only_spans_supported_by_labelers(spark):
    expected = {
        "Dear Maria Velmont, thank you": [("name", "Maria Velmont")],
        "ask Dr. Quorble today": [("name", "Dr. Quorble")],
        "my name is Zorba Quux": [("name", "Zorba Quux")],
        "she lives at 12 Elm Street now": [("address", "12 Elm Street")],
        "born on 1984-03-02": [("birth_date", "1984-03-02")],
        "call (415) 555-0132 or ssn 512-34-6789": [
            ("local_phone", "(415) 555-0132"),
            ("national_id", "512-34-6789"),
        ],
        "write to jo [at] example [dot] org": [
            ("masked_email", "jo [at] example [dot] org")
        ],
        "call +1 (415) 555-0132": [("phone", "+1 (415) 555-0132")],
        "under the General Public License": [],
        "Winter Wheat grows": [],
        "published 2021-03-04, order 000-12-3456": [],
        "card 4111 1111 1111 1112": [],
    }
    texts = list(expected)
    spans_by_text = {
        texts[doc_id]: spans
        for doc_id, spans in detect_pii(
            make_documents_df(spark, enumerate(texts))
        ).collect()
    }
    assert {
        text: [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in spans_by_text.items()
    } == expected


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(
        rng.random((40_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 5)) < 0.7)
    pattern_counts = Counter(map(tuple, votes.tolist()))
    pattern_rows = [
        Row(kind=0, count=n, **dict(zip(LABELERS, vote_pattern)))
        for vote_pattern, n in pattern_counts.items()
    ]
    assert estimate_reliabilities(pattern_rows)[0][0] == pytest.approx(
        accuracies, abs=0.02
    )


def test_span_digests_match_reference_on_sample_corpus(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        spans = reference_pii_spans(row["text"])
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
                ",".join(spans),
            )
        )
    assert_same_rows(personal_data(spark, sample_dir).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(make_documents_df(spark, [])).collect() == []
