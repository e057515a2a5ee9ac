"""Test the secret scanner's candidates, features and held-out accuracy. All credentials here are randomly generated fakes."""

from __future__ import annotations

import base64
import random
import string
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, lit

from granary.llm.queries import secret_report
from granary.llm.secret_scan import (
    SecretClassifier,
    build_corpus_dictionary,
    dictionary_coverage,
    find_candidates,
    scan_secrets,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    misspelt,
    prose,
)


def make_secret_candidate(seed):
    """Return a text containing one candidate, and that candidate's value. Odd seeds produce a secret."""
    rng = random.Random(seed)
    alphanumeric = "".join(rng.choices(string.ascii_letters + "0123", k=32))
    hexadecimal = "".join(rng.choices("0123abcdef", k=32))
    compound_word = prose(seed, 9).replace(" ", "")
    benign_cases = [
        ("commit {}", hexadecimal),
        ("password = {}", "your_password_here"),
        ("{}", compound_word),
    ]
    secret_cases = [
        ("token: '{}'", hexadecimal),
        ("{}", alphanumeric),
        ("db://admin:{}@host", alphanumeric[:12]),
    ]
    template, value = rng.choice(secret_cases if seed % 2 else benign_cases)
    value = value.replace("é", "e").replace("ü", "u")
    return f"{prose(seed, 10)} {template.format(value)} {prose(-seed, 10)}", value


@pytest.fixture(scope="module")
def dictionary(spark):
    return build_corpus_dictionary(
        make_documents_df(spark, [(1, LONG_TEXT), (2, "winter wheat")])
    )


@pytest.fixture(scope="module")
def secrets(spark, dictionary):
    candidates_df = find_candidates(
        make_documents_df(
            spark, [(seed, make_secret_candidate(seed)[0]) for seed in range(400)]
        )
    )
    return SecretClassifier.train(
        candidates_df.withColumn("label", col("document.id") % 2),
        dictionary,
        trees=20,
        depth=6,
    )


def test_coverage_is_fraction_of_characters_in_dictionary_words(dictionary):
    values = ["WinterWheat", "winter_0123", "qqxxyy", "--", "win-ter"]
    assert dictionary_coverage(values, dictionary) == pytest.approx([1, 0.6, 0, 0, 0])


def test_classifier_detects_held_out_secrets_and_filters_false_positives(
    spark, secrets
):
    cases = {seed: make_secret_candidate(seed) for seed in range(1000, 1100)}
    results = scan_secrets(
        make_documents_df(spark, [(seed, text) for seed, (text, _) in cases.items()]),
        secrets,
    ).collect()
    assert len(results) == len(cases)
    for seed, n_candidates, spans in results:
        text, value = cases[seed]
        assert n_candidates == 1 and [
            text[span.start : span.end] for span in spans
        ] == [value] * (seed % 2)


def test_detects_private_key_block_as_one_secret_and_ignores_certificates(
    spark, dictionary
):
    def make_pem_body(seed):
        return base64.encodebytes(random.Random(seed).randbytes(120)).decode().strip()

    pem_types = ["CERTIFICATE", "RSA PRIVATE KEY", "PUBLIC KEY", "PRIVATE KEY"] * 27
    texts = [
        f"See\n-----BEGIN {pem_type}-----\n{make_pem_body(n)}\n-----END {pem_type}-----\nabove"
        for n, pem_type in enumerate(pem_types)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    findings_df = find_candidates(docs.filter("doc_id < 100")).withColumn(
        "label", col("document.id") % 2
    )
    result_df = scan_secrets(
        docs.filter("doc_id >= 100"),
        SecretClassifier.train(findings_df, dictionary, trees=20, depth=4),
    )
    for seed, n_candidates, spans in result_df.collect():
        assert n_candidates == 1 and [
            texts[seed][span.start : span.end] for span in spans
        ] == [make_pem_body(seed)] * (seed % 2)


def test_classifier_separates_candidates_by_source_path_alone(spark, dictionary):
    docs = make_documents_df(
        spark, [(seed, make_secret_candidate(1)[0]) for seed in range(40)]
    )
    docs_with_paths = docs.withColumn(
        "source", expr("if(doc_id % 2 = 1, 'deploy/prod.env', 'tests/fixtures.py')")
    )
    findings_df = find_candidates(docs_with_paths).withColumn(
        "label", col("document.id") % 2
    )
    scored = (
        SecretClassifier.train(findings_df, dictionary, trees=40, depth=2)
        .score(findings_df)
        .collect()
    )
    assert min(row.probability for row in scored if row.label) > max(
        row.probability for row in scored if not row.label
    )


def test_scans_full_text_of_edge_cases_and_returns_one_result_per_row(spark, secrets):
    secret_text = make_secret_candidate(1)[0]
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{LONG_TEXT} 🌾 {secret_text}"),
        (2, secret_text),
        (2, secret_text),
        (None, secret_text),
    ]
    results = scan_secrets(make_documents_df(spark, rows), secrets).collect()
    assert len(results) == len(rows)
    assert sorted(row.doc_id or 0 for row in results if row.secrets) == [0, 1, 2, 2]


def test_keeps_all_candidates_without_labelled_findings(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = SecretClassifier.train(
        find_candidates(empty_df).withColumn("label", lit(1)),
        build_corpus_dictionary(empty_df),
    )
    assert scan_secrets(empty_df, untrained_model).collect() == []
    assert (
        len(
            scan_secrets(
                make_documents_df(spark, [(0, make_secret_candidate(0)[0])]),
                untrained_model,
            )
            .first()
            .secrets
        )
        == 1
    )


def test_coverage_matches_brute_force_substring_lookup(dictionary):
    known_words = {
        word
        for word in [*LONG_TEXT.encode().split(), b"winter", b"wheat"]
        if 3 <= len(word) <= 12
    }
    values = [
        misspelt(prose(seed, 5), seed, typos=2).replace(" ", "") for seed in range(200)
    ]
    expected = []
    for value in map(str.encode, values):
        spans = [
            range(*bounds)
            for bounds in combinations(range(len(value) + 1), 2)
            if value[slice(*bounds)] in known_words
        ]
        expected.append(len(set().union(*spans)) / len(value))
    assert dictionary_coverage(values, dictionary) == pytest.approx(expected)


def test_dictionary_contains_all_words_meeting_min_frequency(spark):
    counts = Counter(LONG_TEXT.split())
    dictionary = build_corpus_dictionary(
        make_documents_df(spark, [(1, LONG_TEXT)]), one_in=5000
    )
    assert sorted(dictionary.counts) == sorted(
        n for n in counts.values() if 5000 * n >= counts.total()
    )


def test_reports_secret_counts_and_offsets_for_unlabelled_documents(spark):
    docs = make_documents_df(
        spark, [(seed, make_secret_candidate(seed)[0]) for seed in range(450)]
    )
    findings_df = find_candidates(docs.filter("doc_id < 400")).withColumn(
        "label", col("document.id") % 2
    )
    for seed, *actual in (
        secret_report(docs, findings_df).filter("doc_id >= 400").collect()
    ):
        text, value = make_secret_candidate(seed)
        assert actual == [
            1,
            seed % 2,
            f"{text.index(value)}:{text.index(value) + len(value)}" * (seed % 2),
        ]
