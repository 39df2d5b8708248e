"""Series features across block borders: many small blocks give the same as one."""

import numpy as np
import pytest

from pricebands.operators import series as windows
from pricebands.plans import features, series
from pricebands.sources.tables import SERIES_MEASURES
from tests.compare import assert_same

JOBS = [(series.price_lags, series.PRICE_LAGS_SQL), (series.rolling_moments, series.ROLLING_MOMENTS_SQL),
        (series.rolling_extrema, series.ROLLING_EXTREMA_SQL), (series.rolling_full, series.ROLLING_FULL_SQL),
        (series.expanding_moments, series.EXPANDING_MOMENTS_SQL), (series.series_differences, series.SERIES_DIFFERENCES_SQL),
        (series.pct_change, series.PCT_CHANGE_SQL), (series.rolling_slope, series.ROLLING_SLOPE_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_small_blocks_match_reference_sql(spark, data_dir, job, sql):
    root = f"{data_dir}/odd"
    assert_same(job(spark, root, block_rows=25), root, sql, ["row_id"], rel=1e-6, abs_=1e-7)


def test_running_spread_of_large_values(spark):
    # Made-up values for the test: unit noise around a hundred million, in twenty blocks.
    values = 1e8 + np.random.default_rng(1).normal(size=2_000)
    rows = [(1, i + 1, float(v)) for i, v in enumerate(values)]
    numbered = spark.createDataFrame(rows, "key long, seq long, x double")
    got = {r.seq: r for r in windows.expanding_moments(numbered, "key", ["x"], block_rows=100).collect()}
    for n in [2, 99, 100, 101, 555, 2_000]:
        assert got[n].x_expanding_mean == pytest.approx(values[:n].mean(), rel=1e-14)
        assert got[n].x_expanding_std == pytest.approx(values[:n].std(ddof=1), rel=1e-5)


def test_all_features_in_one_pass_equal_the_single_jobs(spark, data_dir):
    root = f"{data_dir}/odd"
    numbered = series.numbered_history(spark, root, SERIES_MEASURES)
    both = windows.all_series_features(numbered, "product_id", SERIES_MEASURES, series.ROLLING, block_rows=25).cache()
    for job, sql in JOBS[1:3] + JOBS[4:]:
        names = job(spark, root).columns
        assert_same(both.select(*names), root, sql, ["row_id"], rel=1e-6, abs_=1e-7)


def test_ranks_when_each_value_is_its_own_part(spark, data_dir):
    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert_same(features.group_pct_rank(spark, root), root, features.GROUP_PCT_RANK_SQL, ["row_id"], rel=1e-6, abs_=1e-7)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
