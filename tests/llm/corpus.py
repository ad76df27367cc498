"""Small test corpora. All text is synthetic."""

import random
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Output and intermediate column names used by the operators.
CLASHING_COLUMN_NAMES = """
    id key row score count word words n_words n_tokens n_rows fingerprint component_id rate copies
    copy changed secrets findings shard slot root similarity license directory toxic training
    source_group lang_pred p_good
""".split()


def prose(
    n_words: int, seed: int, syllables: str = "ka lo mi ru te sa no vi pe du"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(prose(100, line) for line in range(2_000))

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\n\v\f\r ", "en", "web", 7),
    (4, "12 345 !!!", "en", None, 10),
    (5, "ÆØÅ İstanbul ΣΑΣ 東京 🙂 a\0b \x1c \x85 \xa0 one two", "no", "web", None),
    (6, prose(60, 1), "en", "web", 1),
    (6, prose(60, 1), "en", "web", 1),
    (6, prose(60, 1), "en", "books", 1),
    (6, prose(60, 2), "en", "web", 1),
    (7, prose(60, 1), None, "books", 1),
    (None, prose(60, 3), "en", "web", 1),
    (None, prose(60, 4), "en", "web", 1),
    (None, None, None, None, None),
    (-8, LONG_TEXT, "en", "books", len(LONG_TEXT)),
    (9, "lo" * 20_000, "en", "web", 40_000),
    (10, "x", "en", "web", 1),
]


def table(spark, rows, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    rows = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema), schema)


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from texts or from tuples of leading column values.

    Plain texts get their zero-based position as ``doc_id``.
    """
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    clashing_df = docs_df.withColumns(
        {name: lit("theirs") for name in CLASHING_COLUMN_NAMES}
    )
    return clashing_df.withColumn("odd.name", create_map(lit("a"), lit(1)))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def ids(df: DataFrame) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def connect_corpus_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
    return connection
