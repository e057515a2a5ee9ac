"""Quality rules in plain SQL functions: counts of words and repetition, and a likelihood ratio of hashed n-grams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    broadcast,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    log,
    nullif,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from granary.llm.corpus import NULL_ID_SENTINEL, document_key
from granary.llm.expressions import bind_once
from granary.llm.staging import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Log-ratios are whole millionths, whose sums do not depend on the order in which tasks finish.
_FIXED_POINT_SCALE = 1_000_000
_POSITION_BITS = 32


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """For every bucket of n-grams, the logarithm of how much likelier it is in trusted text than in the raw corpus."""

    weights: DataFrame
    buckets: int

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        trusted: DataFrame,
        *,
        buckets: int = 2**17,
        smoothing: float = 4,
    ) -> LikelihoodRatioModel:
        """Compare the multinomials of hashed words and word pairs in all ``trusted`` texts and all ``raw`` ones.

        Both are brought to the trusted one's size and given ``smoothing`` more counts per bucket, so a rare n-gram
        weighs next to nothing. Without trusted texts, no n-gram weighs anything.
        """
        in_raw = _bucket_counts(raw, buckets, "raw")
        in_target = _bucket_counts(trusted, buckets, "target")
        counts = materialize(in_raw.join(in_target, "bucket", "full").fillna(0))
        n_raw, n_target = (
            total or 0 for total in counts.agg(F.sum("raw"), F.sum("target")).first()
        )
        expected = col("raw") * (n_target / max(n_raw, 1))
        weight = F.round(
            log((col("target") + smoothing) / (expected + smoothing))
            * _FIXED_POINT_SCALE
        ).cast("bigint")
        return cls(counts.select("bucket", weight.alias("weight")), buckets)

    def log_ratios(self, docs: DataFrame) -> DataFrame:
        """The mean ``log_ratio`` per n-gram of every ``document`` that has words.

        The weights have at most ``buckets`` rows and are broadcast, and a text's n-grams are summed in the task that
        read it, so one row per document is shuffled. A bucket that neither corpus has seen weighs nothing.
        """
        keyed = docs.select(document_key().alias("document"), "text").select(
            "document.*", "text"
        )
        weighed = _explode_ngram_buckets(keyed, self.buckets).join(
            broadcast(self.weights), "bucket", "left"
        )
        mean = coalesce(F.sum("weight"), lit(0)) / F.count("*") / _FIXED_POINT_SCALE
        means = weighed.groupBy("id", "text_hash").agg(mean.alias("log_ratio"))
        return means.select(struct("id", "text_hash").alias("document"), "log_ratio")


def apply_quality_rules(
    docs: DataFrame, model: LikelihoodRatioModel, threshold: float = -0.25
) -> DataFrame:
    """Judge every document by its length and repetition, and then by its likelihood ratio.

    Returns a row per input row: ``doc_id``, the counts of ``text_statistics``, ``base_failed`` (fewer than 50 words,
    or more than half of them in repeated three-word windows), ``kept`` (not failed, and a ``log_ratio`` of at least
    ``threshold``) and that ratio. The default rejects a text whose n-grams are on average over a fifth rarer in trusted
    text than in the corpus at large.

    A null or blank text has counts of 0 and no ratio, and fails. Repeated rows and rows without an id are judged like
    any other. Other columns are ignored, and an empty table gives no rows.
    """
    counted = docs.select(
        document_key().alias("document"), inline(array(text_statistics("text")))
    )
    failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return counted.join(model.log_ratios(docs), "document", "left").select(
        nullif("document.id", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        *counted.columns[1:],
        failed.alias("base_failed"),
        (~failed & (col("log_ratio") >= threshold)).alias("kept"),
        "log_ratio",
    )


def text_statistics(column: str) -> Column:
    """A struct of counts over a text whose words are separated by ASCII white space.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters of ``#*$%&|<>``;
    ``n_dup_lines``, the lines with a word that equal an earlier line; and ``n_repeat_words``, the words inside
    three-word windows that occur more than once.
    """
    text = coalesce(column, lit(""))
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )

    def counts(words: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": bind_once(
                lines, lambda own: size(own) - size(array_distinct(own))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in named.items())
        )

    return bind_once(_split_words(text), counts)


def _split_words(text: Column) -> Column:
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows by a hash packed with their position, then compare the words of those whose hashes meet."""

    def window(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def with_twin(items: Column, part: Callable[[Column], Column]) -> Column:
        def beside(own: Column) -> Column:
            return F.filter(
                own,
                lambda item, i: part(item).isin(
                    part(get(own, i - 1)), part(get(own, i + 1))
                ),
            )

        return bind_once(sort_array(items), beside)

    def spelled(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("window"), start.alias("start")
        )

    hashed = transform(
        sequence(lit(0), size(words) - 3),
        lambda start: shiftleft(F.hash(*window(start)).cast("bigint"), _POSITION_BITS)
        + start,
    )
    suspects = with_twin(hashed, lambda packed: shiftright(packed, _POSITION_BITS))
    repeats = with_twin(transform(suspects, spelled), lambda suspect: suspect["window"])
    covered = flatten(
        transform(
            repeats, lambda repeat: sequence(repeat["start"], repeat["start"] + 2)
        )
    )
    return when(size(words) > 3, size(array_distinct(covered))).otherwise(0)


def _explode_ngram_buckets(docs: DataFrame, buckets: int) -> DataFrame:
    """Two rows for each word in place of ``text``: its bucket, and that of its pair with the next word or the end."""
    others = [column for column in docs.columns if column != "text"]
    words = col("words")
    pairs = arrays_zip(words, F.slice(words, 2, size(words)).alias("following"))
    hashes = xxhash64("pair.words"), xxhash64("pair.words", lit(0), "pair.following")
    return (
        docs.select(*others, _split_words(col("text")).alias("words"))
        .select(*others, explode(pairs).alias("pair"))
        .select(
            *others,
            explode(array(*(pmod(own, buckets) for own in hashes))).alias("bucket"),
        )
    )


def _bucket_counts(docs: DataFrame, buckets: int, name: str) -> DataFrame:
    return (
        _explode_ngram_buckets(docs.select("text"), buckets)
        .groupBy("bucket")
        .agg(F.count("*").alias(name))
    )
