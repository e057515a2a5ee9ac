"""Tests for toxicity lexicon matching, normalization and learning. The insults and obfuscations are synthetic."""

from __future__ import annotations

import random

import pytest

from granary.llm.queries import toxicity_scores
from granary.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    drop_toxic,
    normalize_words,
    learn_lexicon,
    toxicity_score,
)
from tests.inputs import read_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, labels, prose, reworded

LEXICON = Lexicon(
    {"idiot*": 1.0, "loser": 0.5, "shut up": 0.25, "trash": 0.125},
    ("trash can", "idiot proof"),
)


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "“ldlot”!!",
        "idiot$$$",
    ],
)
def test_normalizes_obfuscated_words(disguised):
    assert normalize_words(disguised) == ["idiot"]


def test_normalization_preserves_numbers_and_accents():
    assert normalize_words("455 for $5, née") == ["455", "for", "5", "née"]


def test_leading_at_sign_is_treated_as_letter_except_in_mentions():
    assert normalize_words("@sshole @$$hole @stupid") == normalize_words(
        "asshole asshole stupid"
    )


def test_unaccented_terms_ignore_accents_and_accented_terms_require_them(spark):
    lexicon = Lexicon({"idiot*": 1.0, "coño": 1.0}, ("idiot proof",))
    texts = ["ídiot", "i\u0301dïöts", "¡Coño!", "un cono", "cóno", "ídiot proof"]
    assert sorted(
        row.doc_id
        for row in drop_toxic(
            make_documents_df(spark, enumerate(texts)), lexicon
        ).collect()
    ) == [3, 4, 5]


def test_score_depends_on_matched_weight_and_word_count(spark):
    expected_weights = {
        "you 1diots": 1.0,
        "loser loser": 1.0,
        "closer, losers": 0.0,
        "Shut\nup, l0$er": 0.75,
        "an idiot-proof trash can": 0.0,
        "trash can trash": 0.125,
        f"idiot {prose(1, 899)}": 1.0,
    }
    scored_df = make_documents_df(spark, enumerate(expected_weights)).select(
        "text", toxicity_score("text", LEXICON)
    )
    for text, score in scored_df.collect():
        density = expected_weights[text] * 100 / (100 + len(normalize_words(text)))
        assert score == pytest.approx(density / (1 + density))


def test_scores_match_brute_force_reference(spark):
    def find_term_spans(words, term):
        *leading, last = normalize_words(term)
        for start in range(len(words) - len(leading)):
            word = words[start + len(leading)]
            if (
                words[start : start + len(leading)] == leading
                and (word[: len(last)] if "*" in term else word) == last
            ):
                yield range(start, start + len(leading) + 1)

    tokens = [
        "idiot",
        "1diots",
        "proof",
        "trash",
        "can",
        "cans",
        "shut",
        "UP",
        "loser",
        "closer",
        "ok,",
        "-",
    ]
    texts = [
        " ".join(random.Random(seed).choices(tokens, k=seed % 40))
        for seed in range(300)
    ]
    for text, score in (
        make_documents_df(spark, enumerate(texts))
        .select("text", toxicity_score("text", LEXICON))
        .collect()
    ):
        words = normalize_words(text)
        exempt_positions = {
            pos
            for phrase in LEXICON.exceptions
            for span in find_term_spans(words, phrase)
            for pos in span
        }
        spans = [
            (span, weight)
            for term, weight in LEXICON.weights.items()
            for span in find_term_spans(words, term)
        ]
        density = (
            sum(weight for span, weight in spans if span[0] not in exempt_positions)
            * 100
            / (100 + len(words))
        )
        assert score == pytest.approx(density / (1 + density))


def test_learning_downweights_starter_terms_found_in_clean_documents(spark):
    rows = [
        (seed, f"{prose(seed)} {'idiot' if seed < 20 else 'bastardised'}")
        for seed in range(80)
    ]
    weights = learn_lexicon(
        make_documents_df(spark, rows),
        labels(spark, [(seed, int(seed < 20)) for seed, _ in rows]),
    ).weights
    assert weights["bastard*"] < 0.1 and weights["idiot*"] == weights["moron*"] == 1


def test_edge_case_rows_score_zero_and_are_retained(spark):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (1, "what an idiot"), (1, "what an idiot"), (None, "moron")],
    )
    filtered_df = drop_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert filtered_df.select(toxicity_score("text")).collect() == [(0.0,)] * len(
        EDGE_CASE_ROWS
    )
    assert drop_toxic(docs_df, Lexicon({})).count() == len(EDGE_CASE_ROWS) + 3


def test_learns_new_insults_but_ignores_benign_words_in_near_duplicates(spark):
    def make_toxic_text(seed):
        return " ".join(
            [
                prose(seed),
                *random.Random(seed).choices(["grobnik", "grobnak", "zwurf"], k=3),
            ]
        )

    rows = [
        *(
            (seed, make_toxic_text(seed) if seed < 40 else prose(seed))
            for seed in range(300)
        ),
        *(
            (
                1000 + seed,
                reworded(
                    f"{make_toxic_text(0)} harmless bystander {prose(999, 200)}", seed
                ),
            )
            for seed in range(60)
        ),
        *EDGE_CASE_ROWS,
    ]
    labels_df = labels(
        spark,
        {
            (doc_id, int(doc_id < 40 or 1000 <= doc_id < 2000))
            for doc_id, _ in rows
            if doc_id
        },
    )
    lexicon = learn_lexicon(make_documents_df(spark, rows), labels_df)
    unseen_texts = [make_toxic_text(5000), f"{prose(5001)} grobnuk gr0bnek"]
    unseen_texts += [f"{prose(5002, 20)} harmless bystander", prose(999, 200)]
    assert sorted(
        row.doc_id
        for row in drop_toxic(
            make_documents_df(spark, enumerate(unseen_texts)), lexicon
        ).collect()
    ) == [2, 3]


@pytest.mark.parametrize("rows", [[], [(1, "fine")]])
def test_falls_back_to_starter_lexicon_when_a_class_is_missing(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assert learn_lexicon(
        docs_df, labels(spark, [(1, 0)])
    ) == STARTER_LEXICON and drop_toxic(docs_df).count() == len(rows)


def test_predicts_held_out_labels_on_sample_corpus(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    scored_rows = toxicity_scores(spark, sample_dir).collect()
    outcomes = [
        (row.predicted, true_labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    assert (
        outcomes.count((1, 1)) > outcomes.count((0, 1)) and outcomes.count((1, 0)) <= 1
    )
