"""Find personal data by weak supervision, in plain SQL functions.

Regular expressions propose candidate spans, and labelers vote on each by its shape, by gazetteers and by its context.
Nobody labels anything by hand: expectation-maximisation infers from their agreement how far each labeler can be
trusted, and a span classifier is trained on the resulting soft labels. Both are fitted to the corpus-wide counts of
each combination of votes and traits, of which there are at most 10 * 3 ** 5 * 24 however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    floor,
    least,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    try_element_at,
    when,
)

from granary.llm.corpus import document_key
from granary.llm.pii_kinds import PII_KINDS, PiiKind, LabelingRule
from granary.llm.staging import materialize

LABELERS = ("check", "shape", "gazetteer", "context", "boundary")
_CONTEXT_CHARS = 48
# Before any evidence, a labeler counts as having been right 17 times in 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20
_RELIABILITY_RANGE = 0.5, 0.99
# The log-odds that a candidate is personal data if no labeler has anything to say about it.
_ABSTAIN_LOG_ODDS = -3.0


@dataclass(frozen=True)
class SpanModel:
    """How often each labeler is right about each kind, and the weight of every feature in the span classifier."""

    reliabilities: Mapping[tuple[str, str], float]
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, candidates: DataFrame) -> SpanModel:
        """Fit both models to all of ``find_candidates``. Without any, every labeler keeps its prior reliability."""
        patterns = sorted(
            candidates.groupBy(
                "kind", *LABELERS, _candidate_features().alias("features")
            )
            .count()
            .collect()
        )
        reliabilities, soft_labels = estimate_reliabilities(patterns)
        by_name = {
            (kind.name, labeler): float(reliability)
            for kind, row in zip(PII_KINDS, reliabilities)
            for labeler, reliability in zip(LABELERS, row)
        }
        priors = {"silent": _ABSTAIN_LOG_ODDS} | {
            f"{kind} {labeler} {vote}": vote
            * float(np.log(reliability / (1 - reliability)))
            for (kind, labeler), reliability in by_name.items()
            for vote in (1, -1)
        }
        return cls(by_name, _fit_classifier(patterns, soft_labels, priors))

    def probability(self) -> Column:
        """The classifier's probability that a candidate is personal data."""
        weights = str_to_map(
            lit(",".join(f"{name}:{weight}" for name, weight in self.weights.items()))
        )
        terms = transform(
            _candidate_features(),
            lambda feature: try_element_at(
                weights.cast("map<string, double>"), feature
            ),
        )
        return 1 / (
            1
            + exp(
                -aggregate(
                    array_compact(terms), lit(0.0), lambda total, term: total + term
                )
            )
        )


def detect_pii(docs: DataFrame, *, threshold: float = 0.7) -> DataFrame:
    """A row per input row: ``doc_id`` and its ``spans``, by kind in the order of ``KINDS`` and then by start.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the classifier's ``probability``.
    Emails, IP addresses, cards and international phone numbers are spans exactly if they pass their check. The other
    kinds are spans if their probability reaches ``threshold``. Spans of different kinds may overlap.

    A null or empty text has no spans. Repeated rows get equal results and count once in the fit, and a row without an
    id is searched like any other. Other columns are ignored, and an empty table gives no rows.
    """
    candidates = materialize(find_candidates(docs))
    scored = candidates.withColumn(
        "probability", SpanModel.fit(candidates).probability()
    )
    accepted = scored.filter(
        (col("check") == 1) | (col("check") == 0) & (col("probability") >= threshold)
    )
    in_order = sort_array(collect_list(struct("kind", "start", "end", "probability")))
    named = transform(
        in_order, lambda span: span.withField("kind", _kind_name(span["kind"]))
    )
    return (
        docs.select("doc_id", document_key().alias("document"))
        .join(
            accepted.groupBy("document").agg(named.alias("spans")), "document", "left"
        )
        .select("doc_id", coalesce("spans", array()).alias("spans"))
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate span with its kind's number, each labeler's vote (1, -1 or 0) and traits that none of them sees.

    Splitting a text on the pattern that extracts its matches gives the gaps between them, and so their contexts and,
    by a running sum, their offsets. Only numbers are shuffled.
    """
    triggers = {
        pattern: f"trigger_{number}"
        for number, pattern in enumerate(kind.trigger for kind in PII_KINDS)
    }

    def cut(kind: PiiKind) -> Column:
        spans = regexp_extract_all("text", lit(kind.finder), 0)
        gaps = split("text", kind.finder)
        return when(
            col(triggers[kind.trigger]),
            struct(spans.alias("spans"), gaps.alias("gaps")),
        )

    gaps = (
        F.slice("cut.gaps", first, size("cut.spans")).alias(name)
        for first, name in ((1, "gap"), (2, "rest"))
    )
    matches = (
        docs.select(document_key().alias("document"), "text")
        .withColumns(
            {name: col("text").rlike(pattern) for pattern, name in triggers.items()}
        )
        .select(
            "document", posexplode(array(*map(cut, PII_KINDS))).alias("kind", "cut")
        )
        .select(
            "document",
            "kind",
            posexplode(arrays_zip(col("cut.spans").alias("span"), *gaps)),
        )
        .selectExpr(
            "document",
            "kind",
            "pos",
            "col.span",
            "length(col.gap) AS skipped",
            f"right(col.gap, {_CONTEXT_CHARS}) AS before",
            "left(col.rest, 1) AS after",
        )
    )
    span = col("span")
    before = col("before")
    after = col("after")
    described = {
        "check": _dispatch_by_kind(
            lambda kind: (
                when(kind.check(span), 1).otherwise(-1) if kind.check else lit(0)
            )
        ),
        "shape": _dispatch_by_kind(lambda kind: _apply_labeling_rule(span, kind.shape)),
        "gazetteer": _dispatch_by_kind(
            lambda kind: _apply_labeling_rule(span, kind.gazetteer)
        ),
        "context": _dispatch_by_kind(
            lambda kind: _apply_labeling_rule(before, kind.context)
        ),
        "boundary": _apply_labeling_rule(
            concat(F.right(before, lit(1)), after), LabelingRule(no=r"[\p{L}\p{N}_]")
        ),
        "length": length(span),
        "after_colon": before.rlike(r"[:=] ?\z"),
        "ends_clause": after.isin("", "\n", ".", ",", ";"),
    }
    so_far = Window.partitionBy("document", "kind").orderBy("pos")
    return (
        matches.withColumns(described)
        .drop("span", "before", "after")
        .distinct()
        .withColumn("end", F.sum(col("skipped") + col("length")).over(so_far))
        .withColumn("start", col("end") - col("length"))
        .drop("pos", "skipped")
    )


def estimate_reliabilities(
    patterns: Sequence[Row], steps: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Each labeler's accuracy on each kind, and the probability of personal data for each counted pattern of votes.

    The labelers are taken to err independently. One step weighs the votes by the present accuracies; the next measures
    every labeler against that weighted verdict.
    """
    kinds = np.array([row["kind"] for row in patterns], int)
    votes = np.array(
        [[row[labeler] for labeler in LABELERS] for row in patterns]
    ).reshape(-1, len(LABELERS))
    counts = np.array([row["count"] for row in patterns]) * (
        kinds == np.arange(len(PII_KINDS))[:, None]
    )
    reliabilities = np.full(
        (len(PII_KINDS), len(LABELERS)), _PRIOR_RIGHT / _PRIOR_VOTES
    )
    for _ in range(steps):
        log_odds = (votes * np.log(reliabilities / (1 - reliabilities))[kinds]).sum(
            axis=1
        )
        soft_labels = _sigmoid(np.where(votes.any(axis=1), log_odds, _ABSTAIN_LOG_ODDS))
        right = (votes == 1) * soft_labels[:, None] + (votes == -1) * (
            1 - soft_labels[:, None]
        )
        measured = (counts @ right + _PRIOR_RIGHT) / (
            counts @ abs(votes) + _PRIOR_VOTES
        )
        reliabilities = measured.clip(*_RELIABILITY_RANGE)
    return reliabilities, soft_labels


def _fit_classifier(
    patterns: Sequence[Row],
    soft_labels: np.ndarray,
    priors: Mapping[str, float],
    steps: int = 25,
) -> dict[str, float]:
    """Logistic regression on soft labels by damped Newton steps, with a unit ridge towards the prior weights."""
    names = sorted(
        {*priors, *(feature for row in patterns for feature in row["features"])}
    )
    design = np.array(
        [[name in row["features"] for name in names] for row in patterns], float
    ).reshape(-1, len(names))
    counts = np.array([row["count"] for row in patterns])
    weights = start = np.array([priors.get(name, 0.0) for name in names])
    for _ in range(steps):
        predicted = _sigmoid(design @ weights)
        slope = design.T @ (counts * (predicted - soft_labels)) + weights - start
        curvature = design.T * (counts * predicted * (1 - predicted)) @ design + np.eye(
            len(names)
        )
        step = np.linalg.solve(curvature, slope)
        weights = weights - step / max(1, abs(step).max())
    return dict(zip(names, weights.round(6).tolist()))


def _candidate_features() -> Column:
    """What the classifier knows of a candidate, as names: its votes or their absence, and its traits."""

    def named(label: str, value: Column) -> Column:
        return concat_ws(" ", _kind_name(col("kind")), lit(label), value.cast("string"))

    votes = [
        when(col(labeler) != 0, named(labeler, col(labeler))) for labeler in LABELERS
    ]
    traits = (
        named("size", least(floor(log2("length")), lit(6))),
        named("after_colon", col("after_colon")),
        named("ends_clause", col("ends_clause")),
    )
    return array_compact(
        array(*votes, when(coalesce(*votes).isNull(), "silent"), *traits)
    )


def _kind_name(number: Column) -> Column:
    return array(*(lit(kind.name) for kind in PII_KINDS))[number]


def _dispatch_by_kind(expression: Callable[[PiiKind], Column]) -> Column:
    return coalesce(
        *(
            when(col("kind") == number, expression(kind))
            for number, kind in enumerate(PII_KINDS)
        )
    )


def _apply_labeling_rule(subject: Column, vote: LabelingRule) -> Column:
    ballots = (
        when(subject.rlike(pattern), value)
        for pattern, value in ((vote.no, -1), (vote.yes, 1))
        if pattern
    )
    return coalesce(*ballots, lit(0))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
