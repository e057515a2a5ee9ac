"""Queries that run each operator on a full table in a data directory and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    concat_ws,
    exp,
    expr,
    flatten,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from granary.functions import alias_columns
from granary.llm import bpe
from granary.llm.centroids import cluster_vectors
from granary.llm.chat import TEMPLATE, format_chats
from granary.llm.corpus import held_out, read_corpus, get_training_labels
from granary.llm.decontamination import find_contamination
from granary.llm.line_dedup import dedup_lines
from granary.llm.masked_lm import train_masked_model
from granary.llm.near_duplicates import jaccard_join
from granary.llm.pii import detect_pii
from granary.llm.pii_kinds import PII_KINDS
from granary.llm.quality_neighbours import QUALITY_THRESHOLD, NeighbourClassifier
from granary.llm.quality_rules import LikelihoodRatioModel, apply_quality_rules
from granary.llm.resampling import HashedNgrams, ImportanceModel, resample
from granary.llm.secret_scan import (
    SecretClassifier,
    build_corpus_dictionary,
    scan_secrets,
)
from granary.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, toxicity_score
from granary.operators.joins import broadcast_if_small


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of emails, IP addresses, cards and phones, and all spans as text."""
    pii_df = detect_pii(read_corpus(spark, data_dir, "documents"))
    validated_kinds = [kind.name for kind in PII_KINDS if kind.check]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii_df.select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in validated_kinds
        ),
        sha2(
            _format_spans(filter_spans(*validated_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality filter result, using documents labelled good as the target corpus."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    positive_ids = (
        get_training_labels(read_corpus(spark, data_dir, "labels"), "quality")
        .filter("label = 1")
        .select("doc_id")
    )
    target_docs = docs.join(
        broadcast_if_small(positive_ids, positive_ids.count()), "doc_id", "left_semi"
    )
    return apply_quality_rules(docs, LikelihoodRatioModel.fit(docs, target_docs))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked LM on the full corpus and return each document's pseudo-log-likelihood and pseudo-perplexity."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = train_masked_model(docs).score(docs.select("doc_id", "text"))
    return scored.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a nearest-neighbour classifier. Held-out labels are not used."""
    docs = read_corpus(spark, data_dir, "documents")
    classifier = NeighbourClassifier.fit(
        docs, get_training_labels(read_corpus(spark, data_dir, "labels"), "quality")
    )
    return _build_predictions(docs, classifier.score("text"), QUALITY_THRESHOLD)


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Train a random forest on ``findings`` and report candidate counts, secret counts and spans per document."""
    secrets_df = scan_secrets(
        docs, SecretClassifier.train(findings, build_corpus_dictionary(docs))
    )
    return secrets_df.select(
        "doc_id",
        "n_candidates",
        size("secrets").cast("bigint").alias("n_secrets"),
        _format_spans(col("secrets"), "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with the seed lexicon extended from the labels. Held-out labels are not used."""
    docs = read_corpus(spark, data_dir, "documents")
    lexicon = learn_lexicon(
        docs, get_training_labels(read_corpus(spark, data_dir, "labels"), "toxic")
    )
    return _build_predictions(docs, toxicity_score("text", lexicon), TOXICITY_THRESHOLD)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard_join(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the ids of the matching items."""
    overlap_df = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    return bpe.round_trip(
        read_corpus(spark, data_dir, "documents"), bpe.Tokenizer.load()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first, and return each document's text with total and removed line counts."""
    return dedup_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster (k=8), squared distance, cluster and total inertia, and centroid digest."""
    result = cluster_vectors(
        read_corpus(spark, data_dir, "embeddings"),
        dimensions=64,
        k=8,
        rounds=10,
        seed=3,
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
        "centroid_sha256"
    )
    clusters = broadcast(
        result.clusters.select("cluster", "cluster_inertia", "inertia", digest)
    )
    return result.members.join(clusters, "cluster").select(
        *result.members.columns, *clusters.columns[1:]
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the assistant's spans as the loss mask."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the turns and masked text back from the output, and return counts and digests.

    A digest needs its full input, so this report reassembles the segments of long conversations. Formatting does not.
    """
    turn_texts = transform(
        TEMPLATE.read_turns("text"),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    fields = alias_columns(
        turns=turn_texts,
        masked=TEMPLATE.read_masked("text", "loss_spans"),
        chars=length("text"),
    )
    segments = format_chats(turns).select(
        "conv_id", "segment", "is_whole", inline(array(struct(*fields)))
    )
    ordered = sort_array(collect_list(struct("segment", "turns", "masked")))
    agg_exprs = alias_columns(
        turns=flatten(ordered.turns),
        masked=flatten(ordered.masked),
        chars=F.sum("chars"),
    )
    merged = segments.filter("NOT is_whole").groupBy("conv_id").agg(*agg_exprs)
    metrics = alias_columns(
        n_turns=size("turns").cast("bigint"),
        turns_sha256=sha2(array_join("turns", ""), 256),
        loss_chars=length(array_join("masked", "")).cast("bigint"),
        loss_sha256=sha2(array_join("masked", ""), 256),
        formatted_chars=col("chars"),
    )
    return merged.unionByName(
        segments.filter("is_whole").select(*merged.columns)
    ).select("conv_id", *metrics)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and score against benchmark unigrams, and its rank in a 10% sample."""
    docs = read_corpus(spark, data_dir, "documents")
    model = ImportanceModel.fit(
        docs, read_corpus(spark, data_dir, "benchmark"), HashedNgrams(max_words=1)
    )
    return resample(docs, model, percent=10, seed=2024).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
