"""Detect credentials in documents: a broad regex finds candidates, and a random forest filters out false positives."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from granary.llm.batches import Columns, TextBatches, map_texts
from granary.llm.corpus import document_key
from granary.llm.staging import scratch_tables
from granary.llm.vocabulary import Vocabulary, count_terms, select_top_terms
from granary.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedBatch,
    hash_spans,
    ragged_range,
)

MAX_LABELLED = 20_000

# Matches a PEM block body, a URL password, a value after : or =, or any long run of characters used in keys.
_CANDIDATE_PATTERN = re.compile(
    r"""-----BEGIN [A-Z0-9 ]++-----\s*+([A-Za-z0-9+/=]++(?:\s*\n[ \t]*+[A-Za-z0-9+/=]++)*+)"""
    r"""(?:\s*+-----END [A-Z0-9 ]++-----)?"""
    r"""|://[^\s:/@]++:([^\s/@]++)@"""
    r"""|(?<=[:=])(?!//)[ \t]{0,8}["']?([^\s"',;]{6,}+)"""
    r"""|([A-Za-z0-9_+/-]{16,}+)"""
)
_CONTEXT_CHARS = 40
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CHAR_CLASS_BIGRAMS = tuple(product("aA0-", repeat=2))
_SHORTEST_WORD, _LONGEST_WORD = 3, 12
_NEIGHBOUR_BUCKETS = 16

# Context keywords that indicate a credential or a benign identifier, respectively.
_SECRET_KEYWORDS = set(
    "apikey auth bearer credentials key pass passphrase passwd password private pwd secret token".split()
)
_BENIGN_KEYWORDS = set(
    "cache certificate checksum commit digest etag fingerprint hash id integrity md number public revision sha "
    "tracking uuid version".split()
)
# Values used in place of a credential: placeholder words, masks, status words, and references to variables or code.
_PLACEHOLDER_PATTERN = re.compile(
    r"changeme|dummy|example|placeholder|redacted|sample|(?<![a-z0-9])(?:your|here$)|xxxx|\*\*\*"
    r"|^(?:expired|hidden|invalid|missing|optional|required|string|undefined)\W?$"
    r"|^(?:[<{]|\$[{(]|[$%][a-z_]++%?$)|^(?:config|os|process|self|settings)\.|^[a-z_.]++[(\[]",
    re.IGNORECASE,
)
# Documented access token prefixes of well-known providers.
_PROVIDER_PREFIX_PATTERN = re.compile(
    r"AIza|AKIA|ASIA|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|pypi-|[rs]k_live_|shpat_|sk-|xox[abprs]-"
)
# Match the text before a value that is part of a URL, a query parameter, a URL password, or embedded data.
_IN_ADDRESS, _PARAMETER, _LOGIN, _EMBEDDED = _SETTINGS = tuple(
    map(
        re.compile,
        (
            r"(://|www\.)\S*$|https?:$",
            r"[?&]\w+=$",
            r"://[^\s:/@]+:$",
            r"(base64,|data:)$",
        ),
    )
)
# Path components that indicate examples, generated files and production configuration, respectively.
_PATH_KEYWORDS = (
    {"doc", "docs", "example", "examples", "fixtures", "md", "test", "tests"},
    {"dist", "lock", "min", "sum", "vendor"},
    {"config", "deploy", "env", "prod", "secrets", "settings"},
)


@dataclass(frozen=True)
class SecretClassifier:
    """A random forest that separates secrets from false positives, with the dictionary used for feature extraction."""

    dictionary: Vocabulary
    forest: RandomForestClassificationModel | None

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Vocabulary,
        *,
        max_labelled: int = MAX_LABELLED,
        trees: int = 60,
        depth: int = 12,
        seed: int = 2026,
    ) -> SecretClassifier:
        """Train on up to ``max_labelled`` labelled rows from ``find_candidates``, where ``label`` is 1 for a secret.

        Unlabelled rows are ignored. If either class is missing, no model is trained and every candidate is kept.
        """
        columns = "path", "before", "value", "after", "label"
        sample = (
            findings.select(*columns)
            .filter("label IN (0, 1)")
            .orderBy(xxhash64(*columns))
            .limit(max_labelled)
        )
        with scratch_tables(findings.sparkSession) as store:
            train_df = store(
                _with_features(sample, dictionary).select("label", "features")
            )
            if train_df.agg(avg("label")).first()[0] in (None, 0, 1):
                return cls(dictionary, None)
            # With a smaller feature subset, most splits would overfit to the value formats in the labelled data.
            forest = RandomForestClassifier(
                numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
            )
            return cls(dictionary, forest.fit(train_df))

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add a column with the ``probability`` that each candidate is a secret."""
        if self.forest is None:
            return candidates.withColumn("probability", lit(1.0))
        scored = self.forest.transform(_with_features(candidates, self.dictionary))
        return scored.select(
            *candidates.columns, vector_to_array("probability")[1].alias("probability")
        )


def build_corpus_dictionary(docs: DataFrame, one_in: int = 1_000_000) -> Vocabulary:
    """Build a language-agnostic dictionary of the words with a relative corpus frequency of at least ``1 / one_in``.

    The threshold is independent of corpus size and limits the dictionary to ``one_in`` words.
    """
    with scratch_tables(docs.sparkSession) as store:
        counts = store(
            count_terms(
                docs,
                lambda texts: TokenizedBatch.of(texts, ALPHANUMERIC_TRANSLATION).hashes,
            )
        )
        n_frequent = counts.filter(
            col("n") >= counts.agg(F.sum("n") / one_in).scalar()
        ).count()
        return select_top_terms(counts, n_frequent)


def scan_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    *,
    path: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates`` and the detected ``secrets``, sorted by position, for each input row.

    Each secret has a ``start`` and exclusive ``end`` in code points and a ``probability`` of at least ``threshold``.
    Its value is left out of the result. A null or empty text has no candidates, and a null ``path`` is treated as
    empty. Duplicate rows get identical results, and rows with a null id are still scanned. Texts are not truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    spans = (
        classifier.score(find_candidates(docs, path))
        .groupBy("document", "start", "end")
        .agg(F.max("probability").alias("probability"))
    )
    secret_span = when(
        col("probability") >= threshold, struct("start", "end", "probability")
    )
    secrets_df = spans.groupBy("document").agg(
        count("*").alias("n"), sort_array(collect_list(secret_span)).alias("spans")
    )
    return (
        docs.select("doc_id", document_key().alias("document"))
        .join(secrets_df, "document", "left")
        .selectExpr(
            "doc_id",
            "coalesce(n, 0) AS n_candidates",
            "coalesce(spans, array()) AS secrets",
        )
    )


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return each candidate's ``document`` key, ``path``, ``start``, ``end``, ``value`` and surrounding text."""

    def extract_candidates(batches: TextBatches) -> Iterator[Columns]:
        for batch, texts in batches:
            matches = [
                (i, *_extract_match_context(match))
                for i, text in enumerate(texts)
                for match in _CANDIDATE_PATTERN.finditer(text)
            ]
            if matches:
                row_indices, *columns = zip(*matches)
                yield batch["document"].take(list(row_indices)), batch["path"].take(
                    list(row_indices)
                ), *columns

    return map_texts(
        docs.select(
            document_key().alias("document"),
            col(path).cast("string").alias("path"),
            "text",
        ),
        extract_candidates,
        "document struct<id: bigint, text_hash: bigint>, path string, start bigint, end bigint, "
        "before string, value string, after string",
    )


def dictionary_coverage(values: list[str], dictionary: Vocabulary) -> np.ndarray:
    """Return the fraction of each value's letters and digits covered by dictionary words of 3 to 12 bytes."""
    words = TokenizedBatch.of(values, ALPHANUMERIC_TRANSLATION)
    word_indices, offsets = ragged_range(words.ends - words.starts)
    starts = words.starts[word_indices] + offsets
    match_ends = starts.copy()
    for length in range(_SHORTEST_WORD, _LONGEST_WORD + 1):
        in_bounds = np.flatnonzero(starts + length <= words.ends[word_indices])
        matched = in_bounds[
            dictionary.contains(
                hash_spans(
                    words.data, starts[in_bounds], np.full(len(in_bounds), length)
                )
            )
        ]
        match_ends[matched] = starts[matched] + length
    is_covered = np.maximum.accumulate(match_ends) > starts
    value_indices = words.owners[word_indices]
    return np.bincount(value_indices, is_covered, len(values)) / np.maximum(
        np.bincount(value_indices, minlength=len(values)), 1
    )


def _extract_match_context(match: re.Match) -> tuple[int, int, str, str, str]:
    text, (start, end) = match.string, match.span(match.lastindex)
    return (
        start,
        end,
        text[max(start - _CONTEXT_CHARS, 0) : start],
        text[start:end],
        text[end : end + _CONTEXT_CHARS],
    )


def _with_features(candidates: DataFrame, dictionary: Vocabulary) -> DataFrame:
    def extract_features(batches: TextBatches) -> Iterator[Columns]:
        for batch, values in batches:
            contexts = zip(
                *(
                    batch[column].fill_null("").to_pylist()
                    for column in ("path", "before", "after")
                )
            )
            inputs = zip(values, dictionary_coverage(values, dictionary), contexts)
            yield *batch.columns, [
                [*_value_features(value), coverage, *_context_features(*context)]
                for value, coverage, context in inputs
            ]

    input_df = candidates.withColumnRenamed("value", "text")
    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in [*candidates.dtypes, ("features", "array<double>")]
    )
    return map_texts(input_df, extract_features, schema).withColumn(
        "features", array_to_vector("features")
    )


def _value_features(value: str) -> list[float]:
    """Compute length, entropy, placeholder count, provider prefix flag and character class transition frequencies."""
    char_classes = [
        "0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "-"
        for c in value
    ]
    transitions = Counter(pairwise(char_classes))
    n_transitions = max(len(value) - 1, 1)
    return [
        len(value),
        -sum(
            n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
        ),
        len(_PLACEHOLDER_PATTERN.findall(value)),
        int(bool(_PROVIDER_PREFIX_PATTERN.match(value))),
        sum(n for (first, second), n in transitions.items() if first != second)
        / n_transitions,
        *(transitions[bigram] / n_transitions for bigram in _CHAR_CLASS_BIGRAMS),
    ]


def _context_features(path: str, before: str, after: str) -> list[float]:
    """Compute features for the path category, nearby keywords and syntax, and the hashed nearest word on each side."""
    path_parts, words_before, words_after = (
        [part.lower() for part in _IDENTIFIER_PART_PATTERN.findall(text)]
        for text in (path, before, after)
    )
    neighbour_buckets = {
        zlib.crc32(word.encode()) % _NEIGHBOUR_BUCKETS
        for word in words_before[-1:] + words_after[:1]
    }
    return [
        *(len(keywords.intersection(path_parts)) for keywords in _PATH_KEYWORDS),
        *(
            len(keywords.intersection(words))
            for keywords in (_SECRET_KEYWORDS, _BENIGN_KEYWORDS)
            for words in (words_before[-1:], words_before[-3:], words_after[:2])
        ),
        _context_polarity(words_before[-2:], before, after),
        int(before.rstrip(" \t\"'").endswith((":", "="))),
        int(after.startswith("@")),
        *(int(bool(pattern.search(before))) for pattern in _SETTINGS),
        *(int(bucket in neighbour_buckets) for bucket in range(_NEIGHBOUR_BUCKETS)),
    ]


def _context_polarity(words: list[str], before: str, after: str) -> int:
    """Return 1 if the context indicates a credential, -1 if it indicates a benign value, and 0 otherwise.

    All context signals share this one feature, so what the model learns from some generalizes to the others. A benign
    keyword overrides an adjacent secret keyword, as in "public key" or "token id".
    """
    if after.startswith("@") and _LOGIN.search(before):
        return 1
    if _BENIGN_KEYWORDS.intersection(words) or _EMBEDDED.search(before):
        return -1
    if _IN_ADDRESS.search(before):
        return (
            1
            if _PARAMETER.search(before) and _SECRET_KEYWORDS.intersection(words[-1:])
            else -1
        )
    return int(bool(_SECRET_KEYWORDS.intersection(words)))
