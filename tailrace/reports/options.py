"""Filter options for the report pages."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct

from tailrace.operators.merge import union_all
from tailrace.operators.ranking import with_row_number
from tailrace.reports.selection import year_label


def area_options(report: DataFrame) -> DataFrame:
    """Return the distinct non-null area names in a report table, in ascending order."""
    return report.select("area_name").dropna().distinct().orderBy("area_name")


def year_options(report: DataFrame) -> DataFrame:
    """Return the distinct ISO years in a report table as strings, in descending order."""
    return (
        report.select("iso_year")
        .distinct()
        .orderBy(desc("iso_year"))
        .select(year_label())
    )


def year_range(report: DataFrame) -> DataFrame:
    """Return a single row with the minimum and maximum ISO year as strings."""
    return report.select(
        F.min("iso_year").cast("string").alias("min_year"),
        F.max("iso_year").cast("string").alias("max_year"),
    )


def build_filter_options(
    reports: Mapping[str, DataFrame], with_year_range: Collection[str]
) -> DataFrame:
    """Combine the filter options of several reports into one numbered list, scanning each once."""
    null_year = lit(None).alias("iso_year")
    null_name = lit(None).alias("area_name")
    option_structs = array(
        struct(lit("area").alias("option_kind"), "area_name", null_year),
        struct(lit("year").alias("option_kind"), null_name, "iso_year"),
    )
    options = union_all(
        df.select(lit(name).alias("report"), inline(option_structs))
        for name, df in reports.items()
    )
    value = coalesce("area_name", year_label())
    numbered = with_row_number(
        options.distinct().filter(value.isNotNull()),
        ["report", "option_kind"],
        ["area_name", desc("iso_year")],
        into="position",
    )
    list_options = numbered.select(
        "report",
        "option_kind",
        col("position").cast("int"),
        value.alias("option_value"),
    )
    range_options = (
        year_range(numbered.filter(col("report") == name))
        .unpivot([], None, "option_kind", "option_value")
        .withColumns({"report": lit(name), "position": lit(1)})
        for name in with_year_range
    )
    return union_all([list_options, *range_options])
