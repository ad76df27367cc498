"""Test estimators against brute-force references and holdout data, on sample and edge-case data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tailrace import defaults
from tailrace.crosscheck import build_expected_sql
from tailrace.estimation import fill, imputation, queries, regimes, suspects
from tailrace.models import queries as models
from tailrace.operators import least_squares
from tailrace.operators.fixed_effects import estimate_member_effects
from tailrace.sources.inputs import InputTables
from tailrace.telemetry.queries import approx_node_duration_percentiles
from tests.builders import day, make_df
from tests.compare import bag, database

STATION_DAY_KEY = ["station_id", "reference_time"]


@pytest.fixture
def supplied(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request, supplied, awkward_inputs) -> str:
    return supplied if request.param == "supplied" else awkward_inputs.folder


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return database(data_dir).execute(sql).fetchall()


def fetch_expected_df(data_dir: str, query_name: str) -> pd.DataFrame:
    return database(data_dir).execute(build_expected_sql(query_name)).df()


def assert_quantiles(actual: list, groups: list, probabilities: list[float]) -> None:
    values_by_key = {tuple(key): np.sort(values) for *key, values in groups}
    assert len(actual) == len(groups) > 0
    for *key, count, low, middle, high, max_value in actual:
        values = values_by_key[tuple(key)]
        assert (count, max_value) == (len(values), values[-1])
        for probability, estimate in zip(probabilities, (low, middle, high)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - probability * count).min() <= 0.002 * count + 1


def test_precipitation_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups_sql = """
        SELECT el_area, month(reference_time), list(precipitation_mm) FROM precipitation
        WHERE quality_code = 0 AND precipitation_mm > 0 GROUP BY ALL
    """
    actual = queries.approx_daily_precipitation_quantiles(spark, data_dir).collect()
    assert_quantiles(actual, fetch_sql_rows(data_dir, groups_sql), [0.5, 0.9, 0.99])


def test_duration_percentiles_are_within_rank_tolerance(spark, data_dir):
    groups_sql = f"""
        SELECT span_name, list(ms) FROM ({build_expected_sql("telemetry_slowest")})
        WHERE span_name IS NOT NULL GROUP BY ALL
    """
    actual = approx_node_duration_percentiles(spark, data_dir).collect()
    assert_quantiles(actual, fetch_sql_rows(data_dir, groups_sql), [0.5, 0.95, 0.99])


def test_coverage_is_estimated_within_five_percent(spark, data_dir):
    counts_sql = """
        SELECT el_area, year(reference_time) AS y, count(*), count(DISTINCT station_id),
               count(DISTINCT (station_id, reference_time))
        FROM precipitation WHERE precipitation_mm IS NOT NULL GROUP BY ROLLUP (y, el_area)
    """
    expected = {
        (area, year): counts
        for area, year, *counts in fetch_sql_rows(data_dir, counts_sql)
    }
    rows = queries.approx_network_coverage(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for level, area, year, reading_count, *estimates in rows:
        assert level == ("area_year" if area else "year" if year else "all")
        assert reading_count == expected[area, year][0]
        np.testing.assert_allclose(
            estimates, expected[area, year][1:], rtol=0.05, atol=1
        )


def solve_reference_effects(
    members: pd.Series, periods: pd.Series, values: pd.Series
) -> dict:
    """Return the minimum-norm least-squares solution for the full design, demeaned by period."""
    design = pd.get_dummies(members, dtype=float)
    scale = np.sqrt(design.sum())
    demeaned_design = (design - design.groupby(periods).transform("mean")) / scale
    target = values - values.groupby(periods).transform("mean")
    return dict(np.linalg.lstsq(demeaned_design, target, rcond=1e-9)[0] / scale)


def test_wetness_effects_match_least_squares_solution(spark, data_dir):
    weeks_pdf = fetch_expected_df(data_dir, "station_weekly").query(
        "days_with_data == 7"
    )
    result_df = queries.station_wetness_effects(spark, data_dir)
    actual = {row[:2]: row[2:] for row in result_df.collect()}
    assert actual
    for area, area_pdf in weeks_pdf.groupby("el_area"):
        totals = area_pdf.weekly_precipitation_mm
        effects = solve_reference_effects(
            area_pdf.station_id, area_pdf.iso_year * 100 + area_pdf.iso_week, totals
        )
        for station, station_totals in totals.groupby(area_pdf.station_id):
            expected = len(station_totals), station_totals.mean(), effects[station]
            assert actual.pop((area, station)) == pytest.approx(expected, abs=1e-6)
    assert not actual


@pytest.mark.parametrize("members_per_block", [3, 1000])
def test_effects_are_exact_for_chains_and_disconnected_components_at_any_block_size(
    spark, members_per_block
):
    rng = np.random.default_rng(9)
    periods_by_member = {f"chain {n}": [n, n + 1] for n in range(60)}
    periods_by_member |= {
        f"island {n}": rng.choice(range(100, 112), 5, replace=False) for n in range(9)
    }
    periods_by_member |= {"alone": [200, 201]}
    keys = [
        ("hot", member, int(p))
        for member, periods in periods_by_member.items()
        for p in periods
    ]
    keys += [
        ("small", "a", 1),
        ("small", "b", 1),
        ("small", "b", 2),
        ("single", "a", 1),
    ]
    rows = [(*key, rng.normal(20, 10)) for key in keys]
    df = make_df(spark, "group string, member string, period int, value double", rows)
    effects = estimate_member_effects(df, members_per_block).collect()
    assert {(row.group, row.member): row.effect for row in effects} == {
        (group, member): pytest.approx(effect, abs=1e-6)
        for group, group_pdf in df.toPandas().groupby("group")
        for member, effect in solve_reference_effects(
            group_pdf.member, group_pdf.period, group_pdf.value
        ).items()
    }


def test_fill_response_matches_least_squares_solution(spark, data_dir):
    weekly_precipitation = {
        row[:3]: row[3]
        for row in fetch_sql_rows(data_dir, build_expected_sql("weekly_totals"))
    }
    samples_by_area = {}
    for row in (
        fetch_expected_df(data_dir, "reservoir_weeks")
        .dropna(subset="fill_pct_change")
        .itertuples()
    ):
        week_dates = row.observation_date, row.observation_date - timedelta(weeks=1)
        totals = [
            weekly_precipitation.get((row.el_area, *week_date.isocalendar()[:2]))
            for week_date in week_dates
        ]
        if None not in totals:
            angle = 2 * np.pi * row.iso_week / 52
            sample = [1, *totals, np.sin(angle), np.cos(angle), row.fill_pct_change]
            samples_by_area.setdefault(row.el_area, []).append(sample)
    expected = {}
    for area, rows in samples_by_area.items():
        if len(rows) >= 52:
            coefficients, (rss,), _, _ = np.linalg.lstsq(
                np.array(rows)[:, :-1], np.array(rows)[:, -1]
            )
            expected[area] = pytest.approx(
                (len(rows), *coefficients, np.sqrt(rss / len(rows))), rel=1e-8
            )
    actual = {
        row[0]: row[1:] for row in queries.fit_fill_response(spark, data_dir).collect()
    }
    assert actual and actual == expected


def test_fit_is_not_unique_for_constant_collinear_or_overflowing_feature(spark):
    second_feature_fns = {
        "free": lambda x: x * x,
        "zero": lambda x: 0.0,
        "tied": lambda x: 3 * x + 0.1,
        "huge": lambda x: 1e200 * x * x,
    }
    rows = [
        (g, n / 10, fn(n / 10), n % 3)
        for g, fn in second_feature_fns.items()
        for n in range(60)
    ]
    df = make_df(spark, "g string, a double, b double, y double", rows)
    cross_products_df = least_squares.compute_cross_products(df, ["g"], ["a", "b"], "y")
    uniqueness_df = cross_products_df.select(
        "g", least_squares.fit("products")["is_unique"]
    )
    assert dict(uniqueness_df.collect()) == {
        "free": True,
        "zero": False,
        "tied": False,
        "huge": False,
    }


def test_forecast_covers_expected_weeks_and_beats_persistence_baseline(
    spark, data_dir, supplied
):
    weeks_sql = f"""
        WITH known AS (FROM ({build_expected_sql("weekly_fill")}) WHERE fill_pct IS NOT NULL)
        SELECT a.el_area, a.observation_date, a.fill_pct, b.fill_pct FROM known a
        JOIN known b ON b.el_area = a.el_area AND b.observation_date = a.observation_date - 7
        WHERE a.observation_date >= '2025-01-01'
    """
    rows = queries.forecast_reservoir_fill(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        fetch_sql_rows(data_dir, weeks_sql)
    )
    actual, previous, predicted = np.array([row[2:] for row in rows]).T
    assert ((predicted >= 0) & (predicted <= 100)).all()
    if data_dir == supplied:
        assert (
            np.abs(predicted - actual).mean() < 0.6 * np.abs(previous - actual).mean()
        )


def test_forecast_has_no_leakage_from_target_week_or_later(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    target_date = day("2025-06-02")

    def run_forecast(offset: float):
        def perturb(df, date_column: str, *columns: str):
            on_or_after_target = (col(date_column) >= target_date).cast("int")
            return df.withColumns(
                {name: col(name) + offset * on_or_after_target for name in columns}
            )

        weeks_df = models.reservoir_weeks(spark, input_dir)
        precipitation_df = models.int_precipitation_weekly(spark, input_dir)
        forecast_df = fill.forecast_fill(
            perturb(
                weeks_df, "observation_date", "fill_pct", "fill_pct_change", "fill_twh"
            ),
            models.stg_reservoir_min_max_median(spark, input_dir),
            perturb(precipitation_df, "week_end_date", "weekly_precipitation_mm"),
            defaults.TRAINING_CUTOFF,
        )
        return bag(
            forecast_df.where(col("observation_date") == target_date),
            "el_area",
            "predicted_fill_pct",
        )

    assert run_forecast(0) == run_forecast(9) != {}


def test_imputation_covers_expected_days_and_beats_zero_baseline(
    spark, data_dir, supplied
):
    days_sql = """
        SELECT station_id, reference_time, if(known IS NULL, 'missing', 'holdout'), known
        FROM (
            SELECT station_id, reference_time,
                   avg(if(precipitation_mm < 0, 0, precipitation_mm)) FILTER (quality_code = 0)
                       AS known
            FROM precipitation GROUP BY ALL
        )
        QUALIFY known IS NULL
            OR count(known) OVER (PARTITION BY station_id ORDER BY reference_time) % 20 = 0
        ORDER BY ALL
    """
    rows = sorted(queries.impute_missing_readings(spark, data_dir).collect())
    expected = fetch_sql_rows(data_dir, days_sql)
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    actual, estimated = np.array([row[3:] for row in rows], dtype=float).T
    np.testing.assert_allclose(
        actual, np.array([row[3] for row in expected], dtype=float)
    )
    assert (estimated >= 0).all()
    if data_dir == supplied:
        assert np.nanmean(np.abs(estimated - actual)) < 0.65 * np.nanmean(actual)


def test_holdout_values_do_not_leak_into_estimates(spark, data_root):
    readings_df = InputTables(spark, str(data_root / "sf0.001")).read("precipitation")
    baseline_df = imputation.impute_readings(readings_df)
    flagged_df = readings_df.join(
        baseline_df.where("role = 'holdout'"), STATION_DAY_KEY, "left"
    )
    perturbed_mm = col("precipitation_mm") + when(col("role").isNull(), 0).otherwise(
        500
    )
    perturbed_df = flagged_df.withColumn("precipitation_mm", perturbed_mm).select(
        *readings_df.columns
    )
    columns = *STATION_DAY_KEY, "estimated_mm"
    assert bag(imputation.impute_readings(perturbed_df), *columns) == bag(
        baseline_df, *columns
    )


def test_suspect_readings_score_higher_than_valid_readings(spark, data_dir, supplied):
    labels_sql = """
        SELECT station_id, reference_time, precipitation_mm,
               max((quality_code >= 5)::INT) FILTER (quality_code BETWEEN 0 AND 7)
        FROM precipitation WHERE precipitation_mm IS NOT NULL AND reference_time >= '2025-01-01'
        GROUP BY ALL ORDER BY ALL
    """
    rows = sorted(queries.flag_suspect_readings(spark, data_dir).collect())
    assert [row[:4] for row in rows] == fetch_sql_rows(data_dir, labels_sql)
    assert all(0 <= row.score <= 1 for row in rows)
    if data_dir == supplied:
        valid_scores, suspect_scores = (
            np.sort([r.score for r in rows if r.label == n]) for n in (0, 1)
        )
        doubled_ranks = valid_scores.searchsorted(
            suspect_scores, "left"
        ) + valid_scores.searchsorted(suspect_scores, "right")
        assert doubled_ranks.mean() / 2 / len(valid_scores) > 0.8


def test_quality_codes_from_cutoff_onward_do_not_leak_into_scores(awkward_inputs):
    readings_df = awkward_inputs.read("precipitation")
    cutoff = defaults.TRAINING_CUTOFF
    training_codes = when(col("reference_time") < cutoff, col("quality_code"))
    original_scores, masked_scores = (
        bag(suspects.score_readings(df, cutoff).drop("label"))
        for df in (readings_df, readings_df.withColumn("quality_code", training_codes))
    )
    assert original_scores == masked_scores


def test_regime_clustering_converges_with_low_inertia(spark, supplied):
    weeks_pdf = (
        fetch_expected_df(supplied, "weekly_fill").dropna().query("1 <= iso_week <= 52")
    )
    profiles = weeks_pdf.pivot_table("fill_pct", "el_area", "iso_week").dropna()
    result = queries.cluster_reservoir_regimes(spark, supplied).toPandas()
    result = result.set_index("el_area").sort_index()
    centroids = profiles.groupby(result.cluster).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)

    assert list(result.index) == list(profiles.index) and len(centroids) == 4
    assert list(result.observations) == list(
        weeks_pdf.groupby("el_area").size()[profiles.index]
    )
    assert all(
        name == min(members.index) for name, members in result.groupby("cluster")
    )
    np.testing.assert_allclose(result.distance, distances.min(axis=1))
    assert (result.distance**2).sum() < 0.45 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize("distinct_profiles", [2, 5])
def test_duplicate_profiles_are_assigned_to_same_cluster(spark, distinct_profiles):
    levels = [0] * 40 + list(range(distinct_profiles))
    rows = [
        (f"NO{n}", week, level)
        for n, level in enumerate(levels)
        for week in range(1, 54)
    ]
    rows += [("incomplete", week, 1.0 if week > 1 else None) for week in range(1, 54)]
    weeks_df = make_df(spark, "el_area string, iso_week int, fill_pct double", rows)
    cluster_sizes = bag(regimes.cluster_regimes(weeks_df), "cluster")
    assert len(cluster_sizes) == min(distinct_profiles, 4)
    assert cluster_sizes[("NO0",)] > 40 and cluster_sizes.total() == len(levels)
