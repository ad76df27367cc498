"""Price area codes and the county-to-area mapping."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, upper, when

from tailrace.functions.conditions import any_of

# Placeholder code for a station whose price area is unknown.
UNKNOWN_AREA = "??"

# Norway's price areas with their current and former county names, in order of precedence.
COUNTIES_BY_AREA = {
    "NO1": (
        "OSLO",
        "AKERSHUS",
        "ØSTFOLD",
        "BUSKERUD",
        "HEDMARK",
        "OPPLAND",
        "VESTFOLD",
        "TELEMARK",
        "VIKEN",
        "INNLANDET",
    ),
    "NO2": ("AGDER", "ROGALAND"),
    "NO3": ("TRØNDELAG", "MØRE OG ROMSDAL"),
    "NO4": ("NORDLAND", "TROMS", "FINNMARK"),
    "NO5": ("HORDALAND", "SOGN OG FJORDANE", "VESTLAND"),
}

PRICE_AREAS = tuple(COUNTIES_BY_AREA)


def county_to_area(
    county: Column, counties_by_area: Mapping[str, Sequence[str]] = COUNTIES_BY_AREA
) -> Column:
    """Return the first area with a county name contained in the uppercased ``county``, or null."""
    text = upper(county)
    rules = counties_by_area.items()
    return coalesce(
        *(when(any_of(map(text.contains, names)), area) for area, names in rules)
    )


def parse_area_codes(text: str) -> list[str]:
    """Parse a list like ``"no1, No3"`` into sorted, distinct, uppercase codes (NO1 and NO3)."""
    return sorted({code.strip().upper() for code in text.split(",")})


def validate_area_codes(
    codes: Sequence[str], extra_areas: Collection[str] = ()
) -> None:
    if unknown := [code for code in codes if code not in {*PRICE_AREAS, *extra_areas}]:
        raise ValueError(f"Not a price area: {', '.join(map(repr, unknown))}")
