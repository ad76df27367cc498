"""Resample a corpus to target domain and source proportions using only DataFrame operations.

A naive Bayes classifier trained on a labeled table gives each document a posterior over domains.
The document's tokens are attributed to domains in proportion to that posterior, and entirely to its
source. Projected gradient descent then fits one nonnegative sampling rate per document by least
squares, so that the expected token count of every domain and source meets its target.
"""

import json
import logging
import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    nullifzero,
    posexplode_outer,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tailrace.llm.joins import document_key, skew_aware_join
from tailrace.llm.sampling import sample_training_examples, uniform
from tailrace.sources.scratch import materialize

log = logging.getLogger(__name__)

# A target is missed if the relative error exceeds this and the absolute error exceeds one token.
_TARGET_TOLERANCE = 0.01


@dataclass(frozen=True)
class DomainClassifier:
    domains: list[str]
    shares: list[float]
    # Materialized table of bounded size: each ``word`` with its per-domain ``log_likelihoods``.
    words: DataFrame


@dataclass(frozen=True)
class MixtureConfig:
    # Target weights, which need not sum to one. Unlisted names get zero weight, except that the
    # source key ``None`` covers all unlisted sources. If omitted, the observed proportions are
    # smoothed by ``flattening``.
    domain_weights: Mapping[str, float] | None = None
    source_weights: Mapping[str | None, float] | None = None
    # Smoothing exponent for the observed proportions. When used, each source gets its own target.
    flattening: float = 0.5
    # Total number of tokens to sample. Defaults to the size of the corpus.
    token_budget: float | None = None
    # Upper bound on each document's sampling rate. Unbounded by default.
    max_rate: float = math.inf
    # The fit has converged when no total changes by more than this fraction of its target.
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0


@dataclass(frozen=True)
class AllocationTotal:
    kind: str
    name: str | None
    available: float
    target: float
    expected: float


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the expected and target token totals."""

    domain_totals: list[AllocationTotal]
    # One row per source, with the ``name`` and numeric fields of an ``AllocationTotal``.
    source_totals: DataFrame
    # One row per distinct ``key`` (see ``document_key``) and ``source_group``.
    fitted: DataFrame
    recipe: MixtureConfig

    @property
    def totals(self) -> list[AllocationTotal]:
        """Domain totals followed by source totals. Collects the source totals to the driver."""
        source_rows = self.source_totals.orderBy("name").collect()
        return self.domain_totals + [
            AllocationTotal("source", *row) for row in source_rows
        ]

    def rates(self, id_col: str = "doc_id") -> DataFrame:
        """Return one row per corpus row, with its ``rate`` and number of sampled ``copies``."""
        return self.fitted.withColumn(
            "row", explode(sequence(lit(1), "n_rows"))
        ).select(
            col("key.id").alias(id_col),
            "n_tokens",
            "domain",
            "posteriors",
            "rate",
            "copies",
        )


def fit_domain_classifier(
    labeled_docs: DataFrame,
    domain_col: str,
    *,
    text_col: str = "text",
    texts_per_domain: int = 2_000,
    max_words: int = 20_000,
) -> DomainClassifier:
    """Train a naive Bayes classifier on at most ``texts_per_domain`` texts per domain.

    The vocabulary is limited to the ``max_words`` most frequent words. Rows with a null domain or
    text are ignored, and identical texts are deduplicated.
    """
    examples = labeled_docs.select(
        col(domain_col).cast("string").alias("domain"),
        col(text_col).cast("string").alias("text"),
    )
    sample = sample_training_examples(examples, "domain", "text", texts_per_domain)
    domains = list(sample.population)
    population = sum(sample.population.values())
    domain_counts = array(*(count_if(col("domain") == domain) for domain in domains))
    word_counts = materialize(
        sample.rows.select(
            "domain", explode(_tokenize_words(col("text"))).alias("word")
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("total"), domain_counts.cast("array<long>").alias("uses")
        )
        .orderBy(desc("total"), "word")
        .limit(max_words)
    )
    smoothed = [col("uses")[d] + 1 for d in range(len(domains))]
    totals = word_counts.agg(array(*map(F.sum, smoothed))).first()[0]
    log_probs = array(
        *(F.log(count / (total or 1)) for count, total in zip(smoothed, totals))
    )
    words = word_counts.select(
        "word", log_probs.cast("array<double>").alias("log_likelihoods")
    )
    return DomainClassifier(
        domains, [n / population for n in sample.population.values()], words
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig = MixtureConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Fit a sampling rate for every document. Tokens are whitespace-separated words.

    A text that is null or has no words gets rate 0, and one with no known words gets the domain
    priors. Ties for the most likely domain go to the name that sorts first. A null source is
    treated as unlisted. Duplicate rows are all counted, and get the same rate and number of copies.
    Other columns are ignored, and empty input produces no rates.

    Infeasible targets are approximated as closely as ``max_rate`` allows. A warning is logged for
    each missed target, and ``totals`` shows the difference.
    """
    domains = classifier.domains
    texts = docs.select(
        docs[id_col].alias("id"),
        docs[text_col].alias("text"),
        _source_name(docs[source_col], config).alias("source"),
    )
    classified_docs = materialize(_classify_documents(texts, classifier))
    solver = _LeastSquaresSolver(classified_docs, len(domains), config)

    sources = materialize(solver.by_source(classified_docs, lit(1.0)))
    tokens = col("expected")
    smoothed = when(tokens > 0, tokens**config.flattening).otherwise(0.0)
    *available, total_tokens, total_smoothed = solver.by_domain(
        sources, F.sum(tokens), F.sum(smoothed)
    )
    budget = total_tokens if config.token_budget is None else config.token_budget
    shares = _compute_target_shares(
        domains, available, config.domain_weights, config.flattening
    )
    targets = [budget * share for share in shares]
    source_share = _source_share(config, smoothed / (total_smoothed or 1))
    sources = sources.withColumns(
        {"available": tokens, "target": budget * source_share}
    )
    initial_rate = min(budget / max(total_tokens, 1), config.max_rate)
    sources, rate, expected = solver.fit(sources, available, targets, initial_rate)

    top_domain_idx = (
        array_position("posteriors", array_max("posteriors")).cast("int") - 1
    )
    fitted = (
        skew_aware_join(
            classified_docs,
            sources.select("source_group", "n_rows", "steps"),
            "source_group",
        )
        .withColumn("domain", get(lit(domains).cast("array<string>"), top_domain_idx))
        .withColumn("rate", when(col("n_tokens") > 0, rate).otherwise(0.0))
        .withColumn("copies", floor(col("rate") + uniform("key", lit(config.seed))))
        .drop("steps")
    )
    domain_totals = [
        AllocationTotal("domain", *total)
        for total in zip(domains, available, targets, expected)
    ]
    source_totals = sources.select(
        "source_group.name", "available", "target", "expected"
    )
    _warn_on_missed_targets(domain_totals, source_totals)
    return Mixture(domain_totals, source_totals, fitted, config)


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each corpus row once per sampled copy, numbered from 1 in the ``copy`` column.

    A rate of 1.3 always yields one copy, plus a second for 30% of documents, selected by hash.
    """
    copy_counts = mixture.fitted.select("key", "source_group", "copies").filter(
        "copies > 0"
    )
    keyed_docs = docs.select(
        document_key(docs[id_col], docs[text_col]).alias("key"),
        _source_join_key(_source_name(docs[source_col], mixture.recipe)).alias(
            "source_group"
        ),
        struct("*").alias("row"),
    )
    # Most documents have a copy count, so that side is never broadcast. A shuffle hash join avoids
    # sorting the texts.
    copies = keyed_docs.join(
        copy_counts.hint("shuffle_hash"), ["key", "source_group"]
    ).select("row", explode(sequence(lit(1), "copies")).alias("copy"))
    return copies.select(col("row").withField("copy", col("copy")).alias("row")).select(
        "row.*"
    )


def _warn_on_missed_targets(
    domain_totals: list[AllocationTotal], source_totals: DataFrame
) -> None:
    def is_missed(total: AllocationTotal | DataFrame):
        squared_error = (total.expected - total.target) ** 2
        return (squared_error > (_TARGET_TOLERANCE * total.target) ** 2) & (
            squared_error > 1
        )

    missed_sources = source_totals.filter(is_missed(source_totals)).toLocalIterator()
    for kind, totals in (
        ("domain", filter(is_missed, domain_totals)),
        ("source", missed_sources),
    ):
        for total in totals:
            log_args = kind, total.name, total.expected, total.target
            log.warning("The %s %r gets %.0f tokens instead of %.0f", *log_args)


def _tokenize_words(text: Column) -> Column:
    return array_remove(split(lower(text), r"\s"), "")


def _source_name(source: Column, config: MixtureConfig) -> Column:
    """Return the source as a string, or null if ``source_weights`` is set and does not list it."""
    name = source.cast("string")
    if config.source_weights is None:
        return name
    return when(name.isin(list(config.source_weights)), name)


def _source_join_key(name: Column) -> Column:
    """Build a null-safe join key from a source name."""
    return struct(name.isNull().alias("unnamed"), name.alias("name"))


def _source_share(config: MixtureConfig, smoothed_share: Column) -> Column:
    """Return the target fraction of the token budget for each ``source_group``."""
    if config.source_weights is None:
        return smoothed_share
    names = list(config.source_weights)
    name = col("source_group.name")
    shares = dict(
        zip(
            names,
            _compute_target_shares(names, [], config.source_weights, config.flattening),
        )
    )
    default_share = shares.pop(None, 0.0)
    share_by_name = from_json(lit(json.dumps(shares)), "map<string, double>")
    return coalesce(share_by_name[name], lit(default_share))


def _classify_documents(texts: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return ``n_rows``, ``n_tokens`` and ``posteriors`` for each distinct document.

    A document's words are aggregated in the task that reads it, so they are never shuffled. Words
    are far from independent, so the log-likelihood of n words is divided by sqrt(n).
    """
    domain_ids = range(len(classifier.domains))
    exploded_words = posexplode_outer(_tokenize_words(col("text"))).alias("at", "word")
    words = (
        texts.withColumn("text_hash", xxhash64("text"))
        .select("*", exploded_words)
        .drop("text")
    )
    doc_stats = (
        words.join(broadcast(classifier.words), "word", "left")
        .groupBy("id", "text_hash", "source")
        .agg(
            count_if(coalesce("at", lit(0)) == 0).alias("n_rows"),
            F.count("word").alias("words"),
            F.count("log_likelihoods").alias("known"),
            array(*(F.sum(col("log_likelihoods")[d]) for d in domain_ids)).alias(
                "evidence"
            ),
        )
    )
    damping = sqrt(greatest(col("known") * col("n_rows"), lit(1)))
    logits = [
        F.log(lit(classifier.shares[d]))
        + coalesce(col("evidence")[d], lit(0)) / damping
        for d in domain_ids
    ]
    exp_logits = transform("logits", lambda logit: exp(logit - array_max("logits")))
    normalizer = aggregate("odds", lit(0.0), operator.add)
    return (
        doc_stats.withColumn("logits", array(*logits).cast("array<double>"))
        .withColumn("odds", exp_logits)
        .select(
            struct(col("id").isNull().alias("unnamed"), "id", "text_hash").alias("key"),
            _source_join_key(col("source")).alias("source_group"),
            "n_rows",
            expr("words DIV n_rows").alias("n_tokens"),
            transform("odds", lambda x: x / normalizer).alias("posteriors"),
        )
    )


def _compute_target_shares(
    names: Sequence,
    available: Sequence[float],
    weights: Mapping | None,
    exponent: float,
) -> list[float]:
    if weights is None:
        raw_weights = [tokens**exponent if tokens else 0.0 for tokens in available]
    elif (
        set(weights) - set(names)
        or not any(weights.values())
        or min(weights.values()) < 0
    ):
        raise ValueError(
            f"Weights must be nonnegative, not all zero, and for some of {names}"
        )
    else:
        raw_weights = [weights.get(name, 0.0) for name in names]
    return [weight / (sum(raw_weights) or 1) for weight in raw_weights]


@dataclass(frozen=True)
class _LeastSquaresSolver:
    """Projected gradient descent solver over the materialized documents in ``members``.

    Domain state is held in lists and source state in a DataFrame. Each iteration runs one
    aggregation, and its update is a single number per domain and per source. Per-document rates are
    therefore never stored, but recomputed by replaying the domain steps and the source's ``steps``.
    """

    members: DataFrame
    n_domains: int
    recipe: MixtureConfig

    def by_source(self, docs: DataFrame, rate: Column, *group_cols: str) -> DataFrame:
        """Aggregate ``n_rows`` and ``expected`` tokens per source, with a ``by_domain`` split."""
        # The explode prevents the optimizer from inlining the rate expression into every sum.
        tokens = explode(array(rate * col("n_tokens") * col("n_rows")))
        sums = (
            F.sum(col("tokens") * col("posteriors")[d]) for d in range(self.n_domains)
        )
        return (
            docs.withColumn("tokens", tokens)
            .groupBy("source_group", *group_cols)
            .agg(
                F.count("*").alias("n_rows"),
                F.sum("tokens").alias("expected"),
                array(*sums).cast("array<double>").alias("by_domain"),
            )
        )

    def by_domain(self, sources: DataFrame, *extra_aggs: Column) -> list[float]:
        """Return each domain's expected tokens, followed by the results of ``extra_aggs``."""
        sums = (F.sum(col("by_domain")[d]) for d in range(self.n_domains))
        return [n or 0.0 for n in sources.agg(*sums, *extra_aggs).first()]

    def fit(
        self,
        sources: DataFrame,
        available: list[float],
        targets: list[float],
        initial_rate: float,
    ) -> tuple[DataFrame, Column, list[float]]:
        """Fit from a uniform rate and return (sources, rate column, expected tokens per domain)."""
        # Errors are weighted by the inverse of the available tokens, and rates by document token
        # counts. This bounds the curvature by 1 for domains plus 1 for sources, so the step size
        # is stable.
        step_size = 2 / 3 if self.n_domains else 1.0
        domain_steps, expected = [], [initial_rate * tokens for tokens in available]
        sources = sources.withColumns(
            {
                "expected": initial_rate * col("available"),
                "steps": array().cast("array<double>"),
            }
        )
        size = greatest("available", lit(1))
        target = col("target")
        source_steps = array_append(
            "steps", step_size * (col("expected") - target) / size
        )
        # When the target is zero, measure the change relative to the available tokens instead.
        delta = F.abs(col("expected") - col("before")) / coalesce(
            nullifzero(target), size
        )
        scales = [max(tgt or n, 1) for tgt, n in zip(targets, available)]
        while len(domain_steps) < self.recipe.max_steps:
            domain_totals = zip(expected, targets, available)
            domain_steps.append(
                [step_size * (cur - tgt) / max(n, 1) for cur, tgt, n in domain_totals]
            )
            updated_sources = sources.withColumns(
                {"steps": source_steps, "before": col("expected")}
            )
            docs = skew_aware_join(self.members, updated_sources, "source_group")
            group_cols = ("available", "target", "steps", "before")
            sources = materialize(
                self.by_source(
                    docs, self._replay(initial_rate, domain_steps), *group_cols
                )
            )
            previous = expected
            *expected, max_source_delta = self.by_domain(sources, F.max(delta))
            domain_deltas = [
                abs(a - b) / scale for a, b, scale in zip(previous, expected, scales)
            ]
            if max([max_source_delta, *domain_deltas]) <= self.recipe.tolerance:
                break
        return sources, self._replay(initial_rate, domain_steps), expected

    def _replay(self, initial_rate: float, domain_steps: list[list[float]]) -> Column:
        def compute_gradient(domain_step: Column, source_step: Column) -> Column:
            return sum(
                (col("posteriors")[d] * domain_step[d] for d in range(self.n_domains)),
                source_step,
            )

        def descend_and_project(rate: Column, step: Column) -> Column:
            return least(greatest(rate - step, lit(0.0)), lit(self.recipe.max_rate))

        domain_steps_col = from_json(
            lit(json.dumps(domain_steps)), "array<array<double>>"
        )
        gradients = zip_with(domain_steps_col, "steps", compute_gradient)
        return aggregate(gradients, lit(float(initial_rate)), descend_and_project)
