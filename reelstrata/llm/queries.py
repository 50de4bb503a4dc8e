"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, lpad, sha2, size

from reelstrata.llm import (
    chat,
    decontamination,
    embedding_dedup,
    language,
    license_scan,
    lm_scoring,
    mixing,
    quality,
    secret_scan,
    simhash,
)
from reelstrata.llm.corpus import in_fold, read_table
from reelstrata.llm.secret_rules import GENERIC_RULES


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and first step under the default curriculum."""
    mix = mixing.plan_default_mix(read_table(spark, sf_dir, "documents"))
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "first_step"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language, training on three quarters of the documents."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    profiles = language.learn_languages(documents.filter(~held_out))
    return language.identify_languages(documents, profiles).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and its best-matching item."""
    documents = read_table(spark, sf_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.contamination_report(documents, leaks)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document states."""
    documents = read_table(spark, sf_dir, "documents")
    return license_scan.license_report(documents, license_scan.find_licenses(documents))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, and whether to keep it."""
    documents = read_table(spark, sf_dir, "documents")
    model = quality.train_quality_model(documents, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(documents, model)


def chat_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format all conversations as training windows with text, tokens and a loss mask."""
    return chat.format_conversations(read_table(spark, sf_dir, "conversations"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the documents."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 7)
    model = lm_scoring.train_language_model(documents.filter(~held_out))
    return lm_scoring.score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether to keep it."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the generic kinds."""
    findings = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str):
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(secret_scan.format_spans(filter_by_kind(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(col("secrets")).alias("spans"),
    )
