"""The warehouse directory that jobs write to, and the layout of its tables."""

from collections.abc import Iterable
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tailrace.concurrency import map_concurrently
from tailrace.functions.dates import parse_strict_date
from tailrace.sources.filesystem import StoragePath
from tailrace.sources.inputs import InputTables
from tailrace.sources.literals import create_literal_df
from tailrace.sources.partitioned import Grain, open_dated_table
from tailrace.sources.schemas import TABLE_SCHEMAS
from tailrace.sources.scratch import create_scratch_dir
from tailrace.sources.table import Table

DEFAULT_GRAIN = Grain.MONTH

# The date expression that each raw time series table is partitioned by.
_RAW_TABLE_DATE_EXPRESSIONS = {
    "precipitation": lambda: col("reference_time"),
    "reservoir_stats": lambda: parse_strict_date(col("dato_id")),
}
_WEEKLY_RAW_TABLES = {"reservoir_stats"}

# Each import task writes a file to every partition, so small input files are coalesced.
_IMPORT_BYTES_PER_TASK = 128 * 2**20


class Warehouse:
    """Tables under ``root``, in layers such as ``raw``, ``marts``, ``live`` and ``quarantine``.

    New time series tables are partitioned by ``grain``, unless it is ``None``. Tables opened as
    ``weekly`` use the next coarser grain, since they have one seventh as many rows per series.
    """

    def __init__(
        self, spark: SparkSession, root: str, grain: Grain | None = DEFAULT_GRAIN
    ):
        self.spark = spark
        self.root = root
        self.grain = grain
        self._tables: dict[str, Table] = {}

    @classmethod
    def working_copy(
        cls, inputs: InputTables, *table_names: str, grain: Grain | None = DEFAULT_GRAIN
    ) -> "Warehouse":
        """Create a warehouse in scratch space, seeded with copies of the given input tables."""
        warehouse = cls(
            inputs.spark, create_scratch_dir(inputs.spark, "warehouse"), grain
        )
        warehouse.import_tables(inputs, table_names)
        return warehouse

    def import_tables(self, inputs: InputTables, table_names: Iterable[str]) -> None:
        """Overwrite raw tables with the input tables of the same names, without a shuffle."""

        def import_table(name: str) -> None:
            tasks_by_size = inputs.size_in_bytes(name) // _IMPORT_BYTES_PER_TASK
            num_tasks = max(tasks_by_size, self.spark.sparkContext.defaultParallelism)
            self.raw(name).overwrite(
                inputs.read(name).coalesce(num_tasks), gather=False
            )

        map_concurrently(self.spark, import_table, table_names)

    def table(
        self, name: str, dated_by: Column | None = None, weekly: bool = False
    ) -> Table:
        """Return the table at a relative path, partitioned by date if ``dated_by`` is given."""
        if name not in self._tables:
            path = f"{self.root}/{name}"
            if dated_by is None:
                self._tables[name] = Table(self.spark, path)
            else:
                grain = self.grain.coarser if weekly and self.grain else self.grain
                self._tables[name] = open_dated_table(self.spark, path, dated_by, grain)
        return self._tables[name]

    def raw(self, name: str) -> Table:
        date_expr_fn = _RAW_TABLE_DATE_EXPRESSIONS.get(name)
        return self.table(
            f"raw/{name}",
            date_expr_fn() if date_expr_fn else None,
            name in _WEEKLY_RAW_TABLES,
        )

    def mart(self, name: str) -> Table:
        return self.table(f"marts/{name}")

    def quarantine(self, dataset: str, load_id: str) -> Table:
        """Return the table for a load's rejected rows. Rerunning the load overwrites it."""
        return self.table(f"quarantine/{dataset}/load={quote(load_id, safe='')}")

    def failures(self, load_id: str) -> Table:
        """Return the table for a load's failed requests. Rerunning the load overwrites it."""
        return self.quarantine("failures", load_id)

    def read(self, name: str) -> DataFrame:
        """Read a raw table. Raise if it is missing, so that a build cannot publish empty marts."""
        table = self.raw(name)
        if not table.exists():
            raise FileNotFoundError(
                f"{table.path} does not exist; load or import it first"
            )
        return table.read()

    def create_if_missing(self, name: str) -> None:
        """Create an empty raw table if it is missing. Only its initial load should do this."""
        if not self.raw(name).exists():
            self.raw(name).append(
                create_literal_df(self.spark, [], TABLE_SCHEMAS[name])
            )

    def size_in_bytes(self) -> int:
        """Return the total size of the raw tables."""
        return StoragePath(self.spark, self.root).size_of_matches("raw")

    def row_counts(self, table_names: Iterable[str]) -> DataFrame:
        """Count the rows of each raw table, reporting read failures in the ``error`` column."""

        def count_rows(name: str) -> tuple[str, int | None, str | None]:
            try:
                return name, self.raw(name).read().count(), None
            except (PySparkException, Py4JJavaError) as error:
                return name, None, " ".join(str(error).splitlines()[:2])

        counts = map_concurrently(self.spark, count_rows, table_names)
        return create_literal_df(
            self.spark, counts, "table_name string, row_count bigint, error string"
        )
