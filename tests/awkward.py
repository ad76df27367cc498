"""Generate small synthetic input tables that consist mostly of edge cases.

Values are sampled from short lists, so ties, duplicates and boundary values are frequent. Keys are
skewed: one station, one area and one build each account for about a third of their table. Some
response bodies are deliberately malformed.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.builders import (
    make_api_response,
    at,
    make_reservoir_band,
    day,
    listed_area,
    make_observation,
    page,
    make_reading,
    make_recorded_call,
    make_reservoir_week,
    make_observation_response,
)

STATION_IDS = ["S1", "S1", "S1", "S2", "S3", "S4", "s4", "S 5", "stray"]
STATION_NAMES = ["Ås", ' a, "quoted"\r\nname ', "", "Zulu", "alpha", "\U0001d11e", "～"]
DATE_RANGES = [
    "2024-12-23/2025-01-01",
    "2025-01-01/2025-01-06",
    "2025-12-31/2026-01-01",
    "2024-01-01/2025-01-01",
    "2024-12-28/2025-01-03",
]
FAILED_DATE_RANGES = ["2023-12-25/2024-01-01", "2024-01-01/2024-01-08"]
BAD_RESPONSES = [
    ("", 200),
    ("<html>", 502),
    ("[]", 200),
    ("null", 200),
    ("{} {}", 200),
    ("{}", 404),
    ('{"data": [null]}', 200),
    ('{"error": {"reason": 7}}', 404),
    ('{"error": {}}', 200),
    ('{"error": {"reason": "not found", "message": "?"}}', 500),
    (
        '{"data": [{"id": 1, "sourceId": 1, "referenceTime": "", "observations": []}]}',
        200,
    ),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    station_areas = {
        "S1": "NO1",
        "S2": "NO1",
        "S3": "NO3",
        "S4": "NO2",
        "S 5": "no1",
        "closed": "NO7",
    }
    descriptions = [
        "Øvre Bræmark. x",
        " Øvre Bræmark ",
        "B",
        "A.",
        ". x",
        None,
        "\tTab. ",
        "C",
    ]
    return {
        "station_registry": [
            (s, name, station_areas[s]) for s, name in zip(station_areas, STATION_NAMES)
        ],
        "areas_elspot": list(
            map(listed_area, [1, 2, 3, 3, 4, 4, 12, None], descriptions)
        ),
        "precipitation": list(_generate_readings(rng)),
        "reservoir_stats": list(_generate_reservoir_weeks(rng)),
        "reservoir_min_max_median": [
            make_reservoir_band(
                week,
                *(rng.choice([v, v, v, None]) for v in (0.2, 0.5017, 0.8)),
                area=area,
            )
            for area in (1, 2, 3, 12)
            for week in range(1, 53)
        ],
        "observation_responses": list(_generate_observation_responses(rng)),
        "catalog_responses": list(_generate_catalog_responses(rng)),
        "reservoir_responses": list(_generate_reservoir_pages(rng)),
        "run_spans": list(_generate_span_records(rng)),
        "service_recordings": list(_generate_recorded_calls(rng, list(station_areas))),
    }


def _generate_readings(rng: Random):
    values = [
        0.0,
        0.0,
        -1.0,
        0.05,
        0.15,
        -0.25,
        1.005,
        0.1 + 0.2,
        0.04999999999999999,
        999.9,
        None,
    ]
    for _ in range(2500):
        row = make_reading(
            rng.choice(STATION_IDS),
            date(rng.choice([2019, 2020, 2021, 2024, 2025, 2026]), 1, 1)
            + timedelta(days=rng.randint(-50, 50)),
            rng.choice(values),
            rng.choice([0, 0, 0, 0, 2, 6, None]),
            station_name=rng.choice(["Old"] * 30 + STATION_NAMES),
            el_area=rng.choice(["NO1", "NO1", "NO1", "NO2", "NO3", "NO4", "??"]),
            ingested_at=rng.choice([at(-2), at(-1), None]),
        )
        yield from [row] * rng.choice([1, 1, 1, 2])


def _generate_reservoir_weeks(rng: Random):
    fill_ratios = [
        0.2,
        0.4017,
        0.40165,
        0.4016,
        0.5,
        0.6017,
        0.6018,
        0.62345,
        0.8,
        1.01,
        -0.00001,
        None,
    ]
    for area in (1, 2, 3, 4, 12):
        for offset in rng.sample(range(2600), 400 if area == 1 else 150):
            report_date = date(2018, 10, 1) + timedelta(days=offset)
            invalid_overrides = [
                {"dato_id": f"{report_date}\n"},
                {
                    "dato_id": f"{report_date.year}-{report_date.month}-{report_date.day} "
                },
                {"iso_aar": None},
                {"iso_aar": 2021},
                {"iso_uke": 54},
                {"omr_type": "VASS"},
            ]
            yield make_reservoir_week(
                report_date,
                rng.choice(fill_ratios),
                area,
                kapasitet_t_wh=rng.choice([2.0, 2.0, 1.0005, 0.0, None]),
                fylling_t_wh=rng.choice([1.001, 1.0011, 0.999, 0.4, None]),
                fyllingsgrad_forrige_uke=rng.choice(fill_ratios),
                endring_fyllingsgrad=rng.choice(
                    [0.0, 0.0001, -0.00005, 0.3001, -0.3, None]
                ),
            ) | rng.choice([{}] * 40 + invalid_overrides)


def _generate_observation_responses(rng: Random):
    for station in STATION_IDS:
        for date_range in DATE_RANGES + rng.sample(FAILED_DATE_RANGES, 1):
            body, status = rng.choice(BAD_RESPONSES)
            hours = rng.choice([0, 3]) if date_range in FAILED_DATE_RANGES else 0
            yield make_observation_response(
                station, date_range, body, status=status, hours=hours
            )
            end_date = day(date_range[-10:])
            observations = [
                make_observation(
                    rng.choice(
                        [f"{station}:0", f"{station}:0", f"{station}:1", "S2", "X:0"]
                    ),
                    rng.choice(
                        [end_date - timedelta(days=n) for n in range(7)]
                        + ["2024-02-30"]
                    ),
                    rng.choice([0, 0.05, 2.5, None]),
                    **rng.choice(
                        [{}, {}, {}, {"qualityCode": None}, {"elementId": "wind"}]
                    ),
                )
                for _ in range(rng.choice([0, 8, 20]))
            ]
            body, status = rng.choice(
                [(observations, 200)] * 5 + [({"error": {}}, 412)]
            )
            yield make_observation_response(
                station, date_range, body, status=status, hours=rng.choice([1, 1.5, 2])
            )


def _generate_catalog_responses(rng: Random):
    counties = [
        "Trøndelag",
        "møre og romsdal",
        "Troms og Oslo",
        "NORDLAND",
        "Trondelag",
        None,
    ]
    for page_number in range(4):
        body, status = rng.choice(BAD_RESPONSES)
        yield make_api_response(body, status, page_number=page_number)
        for _ in range(2):
            entries = [
                {
                    "id": rng.choice(STATION_IDS),
                    "name": rng.choice([*STATION_NAMES, None]),
                    "county": rng.choice(counties),
                    "validTo": rng.choice(
                        [None, "2024-01-01", "2024-01-01T00:00:00.000Z", ""]
                    ),
                }
                for _ in range(12)
            ]
            yield make_api_response(entries, hours=1, page_number=page_number)


def _generate_reservoir_pages(rng: Random):
    def make_record(**fields) -> dict:
        key_fields = {
            "omrType": rng.choice(["EL"] * 5 + [None]),
            "omrnr": rng.choice([1, 2, 9]),
        }
        return {
            name: v for name, v in (key_fields | fields).items() if rng.random() < 0.9
        }

    def make_week_record() -> dict:
        return make_record(
            dato_Id=f"2021-03-{rng.randint(1, 9):02}",
            iso_aar=2021,
            iso_uke=9,
            fyllingsgrad=rng.choice([1, 0.25, None]),
            endring_fyllingsgrad=rng.choice([0.01, -0.02]),
            erForelopig=rng.choice([True, False]),
        )

    def make_areas_record() -> dict:
        areas = [make_record(beskrivelse=rng.choice(STATION_NAMES)) for _ in range(2)]
        return {"elspot": areas, "land": rng.choice([None, [], areas])}

    record_factories = {
        "reservoir_stats": make_week_record,
        "reservoir_stats_latest_week": make_week_record,
        "reservoir_min_max_median": lambda: make_record(
            iso_uke=1, minFyllingsgrad=rng.random()
        ),
        "areas": make_areas_record,
        "other": lambda: make_record(
            omr_type={"a": 1}, HTTPCode=rng.choice([1, "1", [1]])
        ),
    }
    for resource, factory in record_factories.items():
        for hours in (2, 0, 2, 1):
            body = json.dumps(
                [factory() for _ in range(8)], indent=rng.choice([None, 1])
            )
            yield page(resource, body, hours)
            wrong_type_body = '[{"omrnr": 1.5, "elspot": {}}]'
            yield page(
                resource,
                rng.choice([body[:-9], body + "]", "{}", wrong_type_body]),
                hours + 1,
            )


def _generate_span_records(rng: Random):
    span_names = [
        "Node evaluated a",
        "Node evaluated b",
        "Query executed\n",
        " Query executed",
        None,
    ]
    timestamps = [
        at(0) + timedelta(microseconds=n) for n in (0, 999, 1001, 5_000_000)
    ] + [None]
    for _ in range(500):
        span_id = rng.randrange(40)
        attributes = {
            "node_outcome": rng.choice(["error", "Error", "success", None]),
            "duration_ms": rng.choice([0, 7, 7, -1, None]),
        }
        row = {
            "trace_id": rng.choice(["hot", "hot", "a", "b", "c", None]),
            "span_id": rng.choice([span_id] * 9 + [None]),
            "parent_span_id": rng.choice(
                [span_id + 1 if span_id % 13 else span_id - 2, None]
            ),
            "record_type": rng.choice(["SpanStart", "SpanEnd", "SpanEnd", "LogRecord"]),
            "span_name": rng.choice(span_names),
            "start_time_unix_nano": rng.choice(timestamps),
            "end_time_unix_nano": rng.choice(timestamps),
            "attributes": rng.choice([attributes, attributes, None]),
        }
        yield from [row] * rng.choice([1, 1, 2])


def _generate_recorded_calls(rng: Random, registered_stations: list[str]):
    def make_observations(stations: list, start_date: date) -> list[dict]:
        dates = [start_date] * 4 + [start_date - timedelta(days=1), "2024-02-30"]
        sources = rng.choices(
            [*filter(None, stations), "S2", "X"], k=rng.choice([0, 9])
        )
        return [
            make_observation(s, rng.choice(dates), rng.choice([2.5, None]))
            for s in sources
        ]

    for station in registered_stations:
        for year in range(2015, 2026):
            date_range = f"{year}-01-01/{year + 1}-01-01"
            for hours in rng.sample([0, 1, 2], 2):
                body, status = rng.choice(BAD_RESPONSES)
                yield make_recorded_call(
                    [station], date_range, body, status=status, hours=hours
                )
            for hours in (3, 1):
                yield make_recorded_call(
                    [station],
                    date_range,
                    make_observations([station], date(year, 1, 1)),
                    hours=hours,
                )
    for _ in range(40):
        request_date = date(2024, 12, 28) + timedelta(days=rng.randrange(8))
        stations = rng.choices([*STATION_IDS, None], k=rng.randrange(7))
        body, status = rng.choice(
            [(make_observations(stations, request_date), 200)] * 5
            + [rng.choice(BAD_RESPONSES)]
        )
        date_range = f"{request_date}/{request_date + timedelta(days=1)}"
        yield make_recorded_call(
            stations, date_range, body, status=status, hours=rng.randrange(3)
        )
