"""Corpus queries over a directory of ``documents``, ``labels`` and ``benchmark`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from tailrace.llm import (
    decontamination,
    language,
    likelihood,
    mixing,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from tailrace.llm.lattice import Vocabulary
from tailrace.sources.scratch import materialized

TOXICITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` quarter is excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a hash of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents to keep.

    Very short or repetitive documents are always rejected. The label model decides the rest.
    """
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    return quality.score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("accepted")).alias("kept"),
        "p_good",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the ``labels`` table, holding out a third of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(1, of=3))
    return toxicity.fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of ``held_out`` documents are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_in_fold(1, of=3).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
        "worst_clause",
    )


def language_domains(spark: SparkSession, data_dir: str) -> mixing.DomainClassifier:
    """Fit a domain classifier that uses the documents' language labels as domains."""
    return mixing.fit_domain_classifier(
        read_table(spark, data_dir, "documents"), "lang"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates for square-root sampling of languages and sources."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.fit_mixture(docs, language_domains(spark, data_dir)).rates()


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counter = token_counts.TokenCounter.from_file(
        tokenizer_file or _get_tokenizer_path("byte_bpe_50k.json")
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), counter
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_whole_tokens",
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability, excluding ``held_out`` documents from training."""
    vocabulary = Vocabulary.from_sentencepiece(
        vocabulary_file or _get_tokenizer_path("piece_bpe_32k.model")
    )
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=7)
    return likelihood.score_documents(docs, vocabulary, ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    """Fit a secret detection model on synthetic examples and rule-labelled findings from ``docs``."""
    with materialized(docs.sparkSession, secret_scan.label_by_rules(docs)) as findings:
        return secret_scan.fit_secret_model(findings)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the rule-based matches."""
    docs = read_table(spark, data_dir, "documents")

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span.kind == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    rule_spans = F.filter("secrets", lambda span: span.kind != secret_scan.MODEL_KIND)
    return secret_scan.find_secrets(docs, secret_model(docs)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(secret_scan.format_spans(rule_spans), 256).alias("base_sha256"),
        secret_scan.format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
