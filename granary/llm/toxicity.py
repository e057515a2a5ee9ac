"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on text normalized to undo obfuscation."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, expr, lit, log

from granary.llm.batches import Columns, TextBatches, map_texts, apply_text_udf
from granary.llm.corpus import sample_labelled_documents
from granary.llm.staging import scratch_tables
from granary.llm.words import WHITESPACE_TRANSLATION, TokenizedBatch

TOXICITY_THRESHOLD = 0.3

# Map Cyrillic and Greek homoglyphs to Latin letters. I and l look alike, so both normalize to i.
_HOMOGLYPHS = dict(
    zip(
        "авекмнорстухѕіјԁԛԝαβεικνορτυχıl",
        "abekmhopctyxsijdqwabeikvoptuxii",
        strict=True,
    )
)
# Leetspeak substitutions: digits and symbols used in place of letters.
_LEET_DIGIT_TABLE = str.maketrans("0134578", "oieastb")
_LEET_TABLE = _LEET_DIGIT_TABLE | str.maketrans("@$!", "asi")
_LEET_RUN_PATTERN = re.compile(r"[0-9@$!]+")
# Words can also start with a symbol. A leading @ is a mention unless a doubled letter follows (unlikely in a name).
_LEADING_SYMBOL_PATTERN = re.compile(r"\$|@(.)\1")

# Density is matched weight per this many words. It is also added to each word count to smooth scores of short texts.
_WORDS_PER_UNIT = 100
_TOXIC_DENSITY = 2.0
# Pseudocount: a starter weight is treated as if it were learned from this many matches in toxic documents.
_STARTER_MATCHES = 3
_STEM_LENGTHS = range(4, 8)
_TERMS_PER_BATCH = 200_000


@dataclass(frozen=True)
class Lexicon:
    """Words, phrases and stems (ending in ``*``) weighted from 0 to 1, plus exception phrases that suppress matches."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()


# Common English insults, weighted by how unambiguous they are, with benign uses listed as exceptions.
STARTER_LEXICON = Lexicon(
    dict.fromkeys(
        (
            "asshole*",
            "bastard*",
            "cretin*",
            "dumbass*",
            "idiot*",
            "imbecile*",
            "moron*",
            "scumbag*",
        ),
        1.0,
    )
    | dict.fromkeys(("go to hell", "kill yourself", "nobody likes you"), 1.0)
    | dict.fromkeys(
        (
            "jerk",
            "loser",
            "losers",
            "pathetic",
            "scum",
            "shut up",
            "stupid",
            "worthless",
        ),
        0.6,
    )
    | dict.fromkeys(("disgusting", "dumb", "fool", "garbage", "trash", "ugly"), 0.3),
    (
        "april fool",
        "cretinism",
        "garbage collection",
        "garbage collector",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "moroni",
        "pond scum",
        "soap scum",
        "trash bag",
        "trash can",
    ),
)


def toxicity_score(text: str | Column, lexicon: Lexicon = STARTER_LEXICON) -> Column:
    """Score toxicity from 0 to 1 as ``d / (1 + d)``, where ``d = matched weight / (1 + word count / 100)``.

    Unaccented terms also match accented spellings, to catch obfuscation; accented terms match only as written.
    The score depends only on the text and needs no shuffle. Texts are not truncated; null or empty texts score 0.
    """
    matcher = _TermMatcher(lexicon)
    weights = list(lexicon.weights.values())

    def score_batch(texts: list[str]) -> Columns:
        density = np.array(
            [
                sum(weights[i] for i in term_ids) / units
                for term_ids, units in map(matcher.find, texts)
            ]
        )
        return [density / (1 + density)]

    return apply_text_udf(text, score_batch, "score double")["score"]


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = STARTER_LEXICON,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep rows scoring below the threshold, with all columns. Rows are scored independently, including duplicates."""
    return docs.filter(toxicity_score("text", lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    starter: Lexicon = STARTER_LEXICON,
    *,
    max_labelled: int = 20_000,
    min_evidence: float = 8.0,
) -> Lexicon:
    """Extend a lexicon, in any language, from at most ``max_labelled`` documents with a ``label`` of 1 for toxic.

    Near-duplicates count once. A word or stem is a candidate if the log-likelihood ratio of its association with toxic
    documents reaches ``min_evidence``. Weights are then fitted jointly, so terms that only co-occur with insults get no
    weight. A starter weight can shrink in proportion to its share of matches in clean documents. Labels without a text
    are ignored. If either class is missing (e.g. the table is empty), the starter lexicon is returned unchanged.
    """
    sample = sample_labelled_documents(docs, labels, max_labelled)
    with scratch_tables(docs.sparkSession) as store:
        hashed_docs = sample.withColumn(
            "family", apply_text_udf("text", _shingle_minhash, "hash bigint")["hash"]
        )
        examples = store(
            hashed_docs.groupBy("family", "label").agg(F.min("text").alias("text"))
        )
        toxic_rate = examples.agg(avg("label")).first()[0]
        if toxic_rate in (None, 0, 1):
            return starter
        candidates = _find_candidate_terms(examples, toxic_rate, min_evidence).collect()
        priors = {row.term: 0.0 for row in candidates} | {
            _normalize_term(term): w for term, w in starter.weights.items()
        }
        weights = _fit_weights(examples, replace(starter, weights=priors))
    return replace(
        starter,
        weights={term: weight for term, weight in zip(priors, weights) if weight > 0},
    )


def normalize_words(text: str) -> list[str]:
    """Tokenize text after case folding, removing invisible characters and decoding homoglyphs and leetspeak."""
    normalized = unicodedata.normalize("NFKC", text).casefold()
    return (
        _LEET_RUN_PATTERN.sub(_decode_leetspeak, normalized).translate(_FOLDING).split()
    )


class _CharFoldingTable(dict):
    """A character normalization table for ``str.translate``, populated lazily on lookup."""

    def __missing__(self, codepoint: int) -> str:
        character = chr(codepoint)
        category = unicodedata.category(character)
        self[codepoint] = (
            "" if category in ("Cf", "Mn") else _HOMOGLYPHS.get(character, character)
        )
        if category[0] not in "LMN" and category != "Cf":
            self[codepoint] = " "
        return self[codepoint]


class _AccentFoldingTable(dict):
    """A translation table from accented Latin letters to their normalized base letters. Preserves text length."""

    def __missing__(self, codepoint: int) -> str:
        base = unicodedata.normalize("NFD", chr(codepoint))[0]
        self[codepoint] = (
            _HOMOGLYPHS.get(base, base) if base.isascii() else chr(codepoint)
        )
        return self[codepoint]


_FOLDING = _CharFoldingTable()
_UNACCENTING = _AccentFoldingTable()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits next to a letter and symbols within or starting a word. Keep other numbers and punctuation."""
    before = run.string[run.start() - 1 : run.start()].isalpha()
    after = run.string[run.end() : run.end() + 1].isalpha()
    if after and (before or _LEADING_SYMBOL_PATTERN.match(run.string, run.start())):
        return run[0].translate(_LEET_TABLE)
    return run[0].translate(_LEET_DIGIT_TABLE) if before or after else run[0]


def _normalize_term(term: str) -> str:
    return " ".join(normalize_words(term)) + "*" * term.endswith("*")


class _TermMatcher:
    """An Aho-Corasick matcher for all terms and exceptions. Patterns are space-padded to match at word boundaries."""

    def __init__(self, lexicon: Lexicon) -> None:
        spellings = defaultdict(dict)
        for term_id, term in [
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]:
            normalized = _normalize_term(term)
            pattern = (
                f" {normalized[:-1]}" if normalized.endswith("*") else f" {normalized} "
            )
            spellings[pattern.translate(_UNACCENTING)][pattern] = term_id
        self.automaton = ahocorasick.Automaton()
        for unaccented, ids_by_pattern in spellings.items():
            self.automaton.add_word(unaccented, (unaccented, ids_by_pattern))
        self.automaton.make_automaton()

    def find(self, text: str) -> tuple[list[int], float]:
        """Return the term index of each match outside an exception phrase, and the text length in density units."""
        words = normalize_words(text)
        padded_text = f" {' '.join(words)} "
        raw_matches = (
            self.automaton.iter(padded_text.translate(_UNACCENTING))
            if len(self.automaton)
            else ()
        )
        matches = [
            (end, (term_id, len(unaccented)))
            for end, (unaccented, ids_by_pattern) in raw_matches
            for pattern, term_id in ids_by_pattern.items()
            if pattern == unaccented or padded_text.endswith(pattern, 0, end + 1)
        ]
        excluded = {
            i
            for end, (term_id, length) in matches
            if term_id is None
            for i in range(end - length, end - 1)
        }
        term_ids = [
            term_id
            for end, (term_id, length) in matches
            if term_id is not None and end - length not in excluded
        ]
        return term_ids, 1 + len(words) / _WORDS_PER_UNIT


def _shingle_minhash(texts: list[str]) -> Columns:
    """Compute one MinHash per text over three-word shingles. Near-duplicates usually get the same value."""
    tokens = TokenizedBatch.of(texts, WHITESPACE_TRANSLATION)
    text_indices, _, hashes = tokens.shingles(3)
    min_hashes = tokens.digests()
    np.minimum.at(min_hashes, text_indices, hashes)
    return [min_hashes.view(np.int64)]


def _find_candidate_terms(
    examples: DataFrame, toxic_rate: float, min_evidence: float
) -> DataFrame:
    """Return words and stems associated with toxic documents, ordered by descending log-likelihood ratio."""

    def count_doc_frequencies(batches: TextBatches) -> Iterator[Columns]:
        doc_counts, toxic_counts = Counter(), Counter()
        for batch, texts in batches:
            for label, text in zip(batch["label"].to_pylist(), texts):
                words = set(normalize_words(text))
                terms = words | {
                    f"{word[:n]}*"
                    for n in _STEM_LENGTHS
                    for word in words
                    if len(word) >= n
                }
                doc_counts.update(terms)
                toxic_counts.update(terms if label else ())
            if len(doc_counts) > _TERMS_PER_BATCH:
                yield list(doc_counts), list(doc_counts.values()), [
                    toxic_counts.get(term, 0) for term in doc_counts
                ]
                doc_counts, toxic_counts = Counter(), Counter()
        yield list(doc_counts), list(doc_counts.values()), [
            toxic_counts.get(term, 0) for term in doc_counts
        ]

    def llr_term(observed: Column, class_rate: float) -> Column:
        return coalesce(observed * log(observed / (col("n") * class_rate)), lit(0.0))

    return (
        map_texts(
            examples, count_doc_frequencies, "term string, n bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .withColumn(
            "evidence",
            llr_term(col("toxic"), toxic_rate)
            + llr_term(expr("n - toxic"), 1 - toxic_rate),
        )
        .filter(
            (col("toxic") > col("n") * max(0.5, toxic_rate))
            & (col("evidence") >= min_evidence)
        )
        .orderBy(desc("evidence"), "term")
    )


def _fit_weights(
    examples: DataFrame, priors: Lexicon, n_iterations: int = 200
) -> list[float]:
    """Fit weights by multiplicative updates so toxic examples approach the target density and clean ones zero.

    Each toxic example distributes its target over its matches in proportion to their current weights. A fixed penalty
    per term drives the weights of redundant terms to zero. Matches in clean examples count double against a term.
    """
    matcher = _TermMatcher(priors)

    def count_matches(batches: TextBatches) -> Iterator[Columns]:
        for batch, texts in batches:
            doc_matches = zip(
                batch["family"].to_pylist(),
                batch["label"].to_pylist(),
                map(matcher.find, texts),
            )
            records = [
                (*key, units, *item)
                for *key, (terms, units) in doc_matches
                for item in Counter(terms).items()
            ]
            yield list(zip(*records))

    counts = map_texts(
        examples,
        count_matches,
        "family bigint, label int, units double, term int, n bigint",
    ).toArrow()
    minhash, label, units, term, n = map(
        np.asarray,
        counts.sort_by([(name, "ascending") for name in counts.column_names]),
    )
    n_toxic, n_total = (
        _STARTER_MATCHES + np.bincount(term, freq, len(priors.weights))
        for freq in (n * label, n)
    )
    min_weights = np.array(list(priors.weights.values())) * n_toxic / n_total
    example_ids = np.unique(minhash, return_inverse=True)[1]
    target = _TOXIC_DENSITY * units
    exposure = 1 + np.bincount(term, n * (2 - label), len(min_weights))
    weights = np.maximum(min_weights, 0.5)
    for _ in range(n_iterations):
        contributions = label * n * weights[term]
        allocations = (
            contributions
            * target
            / (np.bincount(example_ids, contributions)[example_ids] + target / 10)
        )
        weights = np.clip(
            (np.bincount(term, allocations, len(min_weights)) - 0.5) / exposure,
            min_weights,
            1,
        )
    return weights.round(3).tolist()
