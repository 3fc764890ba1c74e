"""Tests that compare traffic estimates and models with exact results and baselines."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from tallyworks.plans.traffic import jobs, sql
from tallyworks.sources.datasets import read_dataset
from tallyworks.traffic import forecast, sketches
from tallyworks.traffic.log import parse_timestamped_records
from tallyworks.traffic.segments import FEATURES, SegmentModel
from tests.support import (
    assert_results_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    get_shared_data_dir,
)

TIMESTAMPED_RECORDS_SQL = f"(FROM ({sql.TYPED_RECORDS}) WHERE day IS NOT NULL)"
PROFILE_SCHEMA = "phone string, log_up double, log_down double, night_share double"


def test_audience_estimates_are_exact_for_small_audiences(spark, awkward_dir):
    expected_sql = f"""
        SELECT translate(host, 'AEST', 'aest') AS site, day, count(*), count(DISTINCT phone)
        FROM {TIMESTAMPED_RECORDS_SQL} WHERE phone <> '' GROUP BY site, ROLLUP (day)
    """
    estimates_df = jobs.approx_site_audience(spark, awkward_dir)
    assert collect_sorted_rows(estimates_df) == collect_sorted_rows(
        run_sql(awkward_dir, expected_sql)
    )


def test_large_audiences_are_estimated_from_small_sketches(spark):
    visits_df = spark.range(300_000).selectExpr(
        "'a.test' AS host",
        "date_from_unix_date(int(id / 100000)) AS day",
        "string(id % 150000) AS phone",
    )
    daily_sketches_df = sketches.build_audience_sketches(visits_df)
    assert daily_sketches_df.agg(F.max(length("phones"))).first()[0] < 17_000
    estimates = [
        row[-1]
        for row in collect_sorted_rows(sketches.estimate_audience(daily_sketches_df))
    ]
    assert estimates == pytest.approx([150_000, 100_000, 100_000, 100_000], rel=0.04)


def test_quantiles_are_observed_values_within_rank_error_bound(spark):
    n_lines, min_size = 400_000, 2**60 + 1
    sizes_df = spark.range(n_lines).selectExpr(
        "'' AS category", "2 * id AS up", f"{min_size} AS down"
    )
    quantiles = collect_sorted_rows(sketches.estimate_size_quantiles(sizes_df))
    assert [row[:3] for row in quantiles] == [
        ("", percentile, n_lines) for percentile in (50, 90, 95, 99)
    ]
    for _, percentile, _, size in quantiles:
        rank, remainder = divmod(size - min_size, 2)
        assert remainder == 0
        assert abs(rank - n_lines * percentile / 100) <= n_lines / 1000


def test_quantiles_are_exact_for_small_inputs(spark, awkward_dir):
    expected_sql = f"""
        SELECT category, unnest([50, 90, 95, 99]) AS percent, count(*) AS n_lines,
               unnest(quantile_disc(up + down, [0.5, 0.9, 0.95, 0.99])) AS approx_bytes
        FROM ({sql.TYPED_RECORDS}) GROUP BY category
    """
    assert_results_equal(
        jobs.approx_traffic_quantiles(spark, awkward_dir),
        run_sql(awkward_dir, expected_sql),
    )


def test_every_phone_is_profiled(spark, awkward_dir):
    expected_sql = f"""
        SELECT phone, ln(1 + greatest(sum(up), 0)) AS log_up,
               ln(1 + greatest(sum(down), 0)) AS log_down,
               avg(CAST(hour(event_time) < 6 AS INT)) AS night_share
        FROM {TIMESTAMPED_RECORDS_SQL} GROUP BY phone
    """
    segments_df = jobs.phone_usage_segments(spark, awkward_dir)
    assert_results_equal(
        segments_df.drop("segment"), run_sql(awkward_dir, expected_sql)
    )


def test_segments_have_low_within_cluster_variance(spark):
    phones_pdf = jobs.phone_usage_segments(
        spark, get_shared_data_dir("sf0.01")
    ).toPandas()
    features = phones_pdf[list(FEATURES)].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(phones_pdf.segment) == set(range(5))

    centroids = np.array(
        [
            scaled_features[phones_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = np.square(scaled_features[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == phones_pdf.segment) >= 0.95
    assert (
        np.square(scaled_features - centroids[phones_pdf.segment]).sum()
        <= 0.35 * np.square(scaled_features).sum()
    )


def test_saved_model_assigns_new_phones_despite_constant_feature(spark, tmp_path):
    train_df = create_df(
        spark, PROFILE_SCHEMA, [("light", 1.0, 1.0, 0.1), ("heavy", 9.0, 9.0, 0.1)]
    )
    SegmentModel.fit(train_df).save(spark, str(tmp_path / "model.json"))
    model = SegmentModel.load(spark, str(tmp_path / "model.json"))
    predictions_df = model.assign(
        train_df.union(create_df(spark, PROFILE_SCHEMA, [("new", 8.0, 7.0, 0.9)]))
    )
    segment_by_phone = dict(
        collect_sorted_rows(predictions_df.select("phone", "segment"))
    )
    assert (
        segment_by_phone["new"]
        == segment_by_phone["heavy"]
        != segment_by_phone["light"]
    )


def test_forecast_rmse_is_lower_than_flat_baseline(spark):
    records_df = parse_timestamped_records(
        read_dataset(spark, get_shared_data_dir("sf0.01"), "flow_log")
    )
    metrics = forecast.compute_forecast_rmse(
        forecast.backtest_last_day(records_df)
    ).first()
    assert metrics.rmse <= 0.95 * metrics.baseline_rmse


def test_forecast_covers_every_hour_without_holdout_leakage(spark, awkward_dir):
    records_df = parse_timestamped_records(read_dataset(spark, awkward_dir, "flow_log"))
    holdout_df = records_df.where(col("day") == records_df.agg(F.max("day")).first()[0])
    backtest_df = forecast.backtest_last_day(records_df)
    doubled_backtest_df = forecast.backtest_last_day(records_df.union(holdout_df))
    assert_results_equal(
        doubled_backtest_df, backtest_df.withColumn("n_lines", 2 * col("n_lines"))
    )
    totals = backtest_df.agg(
        count("*"), F.sum("n_lines"), F.min("forecast") >= 0
    ).first()
    assert totals == (4 * 24, holdout_df.count(), True)
