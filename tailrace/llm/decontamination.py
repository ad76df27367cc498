"""Find and remove training documents that contain benchmark passages.

The corpus is indexed once (see ``postings``). The benchmark is then searched against the stored
index in size-bounded blocks, so benchmarks of any size are supported.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from tailrace.llm.batches import sanitize_text
from tailrace.llm.joins import select_keyed_texts, filter_by_keys
from tailrace.llm.postings import get_indexed_documents, search, write_index
from tailrace.sources.filesystem import OwnedDirectory
from tailrace.sources.scratch import materialize, create_scratch_dir, get_scratch_root


@dataclass(frozen=True)
class ContaminationRule:
    # Number of consecutive words from a benchmark item that must occur in a document.
    window: int = 13
    # Maximum number of extra words allowed within the window of a proximity match.
    slop: int = 2
    # A document is contaminated if exact matches cover at least this percentage of its words.
    min_hit_percent: int = 5
    # Approximate size of the benchmark text searched per block. Each task needs about 15 times
    # this much memory.
    block_bytes: int = 4 * 2**20


def find_benchmark_matches(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Find exact and proximity matches of a benchmark (``item_id``, ``text``) in a stored index.

    Each row has the document (``id``, ``shard``, ``slot``), the ``item_id`` as a string, the word
    span [``start``, ``end``), and whether the match is ``exact``. Spans may overlap.
    """
    spark = index.sparkSession
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    items = materialize(items.distinct())
    n_blocks = (
        1 + (items.agg(F.sum(octet_length("text"))).first()[0] or 0) // rule.block_bytes
    )
    output_dir = create_scratch_dir(spark, "passages")
    for block in range(n_blocks):
        block_items = items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block)
        matches = search(
            index,
            block_items.filter(col("text") != "").toArrow(),
            rule.window,
            rule.slop,
        )
        matches.write.mode("append").parquet(output_dir)
    return spark.read.schema(matches.schema).parquet(output_dir)


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return contamination metrics for each row of ``docs``, even if ids are null or duplicated.

    The result has the id, ``n_words``, ``n_hit`` (words in exact matches), ``n_near`` (words in
    exact or proximity matches), the sorted ``item_ids`` with an exact match, and ``contaminated``.
    Other input columns are ignored. Null or empty texts on either side never match, and an empty
    benchmark produces no matches. Items that share an id count as one. Items with a null id
    contribute to the word counts but are omitted from ``item_ids``.
    """
    index_dir = OwnedDirectory(
        docs.sparkSession, get_scratch_root(docs.sparkSession), "tailrace-index"
    )
    try:
        index = write_index(
            docs, f"{index_dir.path}/shards", id_col=id_col, text_col=text_col
        )
        return materialize(
            measure_contamination_from_index(index, benchmark, rule)
        ).withColumnRenamed("id", id_col)
    finally:
        index_dir.remove()


def measure_contamination_from_index(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Like ``measure_contamination``, but use a stored index that is reusable across benchmarks."""
    preceding_spans = Window.partitionBy("shard", "slot").orderBy("start", "end")
    preceding_spans = preceding_spans.rowsBetween(Window.unboundedPreceding, -1)

    def count_newly_covered_words(end: Column) -> Column:
        """Count the words in a span that no preceding span covers."""
        return greatest(
            end - greatest("start", F.max(end).over(preceding_spans)), lit(0)
        )

    match_stats = (
        find_benchmark_matches(index, benchmark, rule)
        .withColumn("hit", count_newly_covered_words(when(col("exact"), col("end"))))
        .withColumn("near", count_newly_covered_words(col("end")))
        .groupBy("shard", "slot")
        .agg(
            F.sum("hit").alias("n_hit"),
            F.sum("near").alias("n_near"),
            collect_set(when(col("exact"), col("item_id"))).alias("item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= rule.min_hit_percent * col("n_words")
    )
    return (
        get_indexed_documents(index)
        .join(match_stats, ["shard", "slot"], "left")
        .select(
            "id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("n_near", lit(0)).alias("n_near"),
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
            is_contaminated.alias("contaminated"),
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Each row is evaluated on its own text."""
    metrics = measure_contamination(
        select_keyed_texts(docs, id_col, text_col), benchmark, rule, id_col="key"
    )
    contaminated_keys = materialize(
        metrics.filter("contaminated").select("key").distinct()
    )
    return filter_by_keys(docs, contaminated_keys, "left_anti", id_col, text_col)
