"""Run a job from a shell or a scheduler. Exits with status 0 on success."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tailrace import commands
from tailrace.functions.dates import DateRange
from tailrace.plans.build import Checks
from tailrace.query_index import discover_queries
from tailrace.session import build_session, tune_shuffle_partitions
from tailrace.sources.inputs import InputTables
from tailrace.sources.partitioned import Grain
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.jobs import STREAM_JOBS

COMMANDS = (
    commands.bootstrap,
    commands.import_tables,
    commands.fetch_observations,
    commands.fetch_days,
    commands.fetch_gaps,
    commands.fetch_catalog,
    commands.fetch_reservoir,
    commands.load_precipitation,
    commands.load_days,
    commands.export_precipitation,
    commands.compact,
    commands.load_reservoir,
    commands.replay_reservoir,
    commands.stations,
    commands.build,
    commands.check,
    commands.daily,
    commands.refresh_trends,
    commands.extracts,
    commands.pages,
    commands.stream,
    commands.query,
)

_GRAINS = {grain.value: grain for grain in Grain} | {"none": None}

# argparse settings per command parameter. Parameters not in _POSITIONAL become --flags.
_POSITIONAL = ("job", "name")
_OPTIONS = {
    "job": dict(choices=STREAM_JOBS),
    "name": dict(
        choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    ),
    "inputs": dict(required=True, help="folder of input tables and landed responses"),
    "warehouse": dict(required=True, help="folder of the raw tables and marts"),
    "grain": dict(
        choices=_GRAINS, default="month", help="partitions of newly created tables"
    ),
    "output": dict(required=True, help="folder to write to"),
    "save": dict(help="new folder to write the rows to, as Parquet"),
    "days": dict(
        required=True, type=DateRange.parse, help="FROM/TO, the last day excluded"
    ),
    "run_date": dict(type=date.fromisoformat, help="today by default"),
    "pages_since": dict(
        type=date.fromisoformat, help="skip reservoir pages landed before a day"
    ),
    "areas": dict(help="comma-separated area codes; all by default"),
    "area_name": dict(help="every named area by default"),
    "from_year": dict(type=int),
    "to_year": dict(type=int),
    "url": dict(
        required=True, help=f"endpoint; ${commands.CLIENT_ID_VARIABLE} is the client id"
    ),
    "resource": dict(required=True, action="append", nargs=2, metavar=("NAME", "URL")),
    "resume": dict(
        action="store_true", help="skip requests that already have a good answer"
    ),
    "service_url": dict(
        help="the weather service's endpoint; its recordings answer by default"
    ),
    "include_closed": dict(action="store_true"),
    "checks": dict(choices=[mode.value for mode in Checks], default=Checks.GATE.value),
    "files_per_batch": dict(type=int, help="by default as many as make up 64 GB"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tailrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        param_names = list(inspect.signature(command).parameters)
        for name in (
            [*param_names, "grain"] if "warehouse" in param_names else param_names
        ):
            flag = name if name in _POSITIONAL else "--" + name.replace("_", "-")
            subparser.add_argument(flag, **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tailrace").setLevel(logging.INFO)
    spark = spark or build_session()
    if "inputs" in options:
        options["inputs"] = InputTables(spark, options["inputs"])
    if "warehouse" in options:
        options["warehouse"] = Warehouse(
            spark, options["warehouse"], _GRAINS[options.pop("grain")]
        )
    sources = [options[name] for name in ("inputs", "warehouse") if name in options]
    tune_shuffle_partitions(spark, sum(source.size_in_bytes() for source in sources))
    command = options.pop("command")
    return 0 if command(**options) else 1
