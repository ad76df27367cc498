"""Registry of the streaming jobs and their input tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tailrace.sources.inputs import InputTables
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming import readings, reservoir, responses, spans


@dataclass(frozen=True)
class StreamJob:
    """A streaming job and its inputs.

    ``update`` is called with the ``streamed`` table, the static ``fixed`` tables and the warehouse.
    """

    update: Callable[..., DataFrame]
    streamed: str
    fixed: tuple[str, ...] = ()

    def run(
        self,
        inputs: InputTables,
        warehouse: Warehouse,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Process the files that have landed since the last run and return the output table."""
        stream_df = inputs.stream(self.streamed, files_per_batch)
        return self.update(stream_df, *map(inputs.read, self.fixed), warehouse)


_REGISTRY = ("station_registry",)
_BANDS = ("reservoir_min_max_median",)

STREAM_JOBS = {
    "precipitation": StreamJob(
        responses.ingest_responses, "observation_responses", _REGISTRY
    ),
    "fetch-health": StreamJob(
        responses.update_fetch_health, "observation_responses", _REGISTRY
    ),
    "weekly-precipitation": StreamJob(
        readings.update_weekly_precipitation, "precipitation"
    ),
    "latest-readings": StreamJob(readings.update_latest_readings, "precipitation"),
    "reservoir-stats": StreamJob(reservoir.merge_weekly_stats, "reservoir_responses"),
    "status-changes": StreamJob(
        reservoir.update_status_changes, "reservoir_stats", _BANDS
    ),
    "unfinished-spans": StreamJob(spans.update_unfinished_spans, "run_spans"),
}
