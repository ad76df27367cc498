"""Build a training corpus from a table of documents in five stages.

Each stage takes a Spark session, the output of the previous stage, and the input directory, from
which it reads any training or reference data. All stages except the last preserve the input
schema. Empty input produces empty output, and texts are never truncated.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tailrace.llm import (
    decontamination,
    mixing,
    queries,
    secret_scan,
    simhash,
    toxicity,
)
from tailrace.session import build_session, tune_shuffle_partitions
from tailrace.sources.inputs import InputTables
from tailrace.sources.scratch import materialize, materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold. Null and empty texts are kept."""
    model = queries.toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap too much with the benchmark. Null and empty texts are kept."""
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for the affected documents. No rows are dropped."""
    return secret_scan.redact_secrets(
        docs, queries.secret_model(docs), length_col="n_chars"
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, weighting languages and sources by the root of their token share.

    Repeated samples of a document are numbered in ``copy``. Texts with no words are dropped.
    """
    mixture = mixing.fit_mixture(docs, queries.language_domains(spark, sf_dir))
    return mixing.sample_mixture(docs, mixture)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in scratch space and deleted once the next
    stage has been materialized.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    materialized(spark, stage(spark, docs, sf_dir))
                )
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(
        description="Turn a table of documents into a training corpus."
    )
    parser.add_argument(
        "inputs", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder to write the corpus to, as Parquet")
    args, spark = parser.parse_args(), build_session()
    tune_shuffle_partitions(
        spark, InputTables(spark, args.inputs).size_in_bytes("documents")
    )
    run(spark, args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
