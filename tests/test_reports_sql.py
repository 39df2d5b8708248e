"""Profiling and submission jobs against their reference SQL."""

import pytest

from pricebands.operators import profiling as operators
from pricebands.plans import profiling, submissions
from tests.compare import assert_same

CASES = [
    (profiling.table_info, profiling.TABLE_INFO_SQL, ["column_name"]),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL, ["column_name"]),
    (profiling.distinct_counts, profiling.DISTINCT_COUNTS_SQL, ["column_name"]),
    (profiling.describe_columns, profiling.DESCRIBE_COLUMNS_SQL, ["column_name"]),
    (profiling.duplicate_rows, profiling.DUPLICATE_ROWS_SQL, ["row_id", "loaded_at"]),
    (profiling.histogram, profiling.HISTOGRAM_SQL, ["column_name", "bin"]),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL, ["column_name", "value"]),
    (profiling.box_stats, profiling.BOX_STATS_SQL, ["column_name"]),
    (profiling.tail_counts, profiling.TAIL_COUNTS_SQL, ["column_name"]),
    (profiling.quantile_bounds, profiling.QUANTILE_BOUNDS_SQL, ["column_name"]),
    (profiling.calendar_counts, profiling.CALENDAR_COUNTS_SQL, ["part", "value"]),
    (profiling.month_period_counts, profiling.MONTH_PERIOD_COUNTS_SQL, ["period"]),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    (profiling.target_correlation, profiling.TARGET_CORRELATION_SQL, ["feature", "target"]),
    (profiling.correlation_ranking, profiling.CORRELATION_RANKING_SQL, ["feature"]),
    (submissions.interval_summary, submissions.INTERVAL_SUMMARY_SQL, ["submission_id"]),
    (submissions.validate_submission, submissions.SUBMISSION_DEFECTS_SQL, ["submission_id"]),
    (submissions.repair_interval, submissions.REPAIRED_INTERVALS_SQL, None),
    (submissions.blend_submissions, submissions.BLENDED_SUBMISSIONS_SQL, ["row_id"]),
    (submissions.submission_agreement, submissions.SUBMISSION_AGREEMENT_SQL,
     ["submission_a", "submission_b"]),
    (submissions.export_submission, submissions.CLEAN_SUBMISSION_SQL, ["row_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, job, sql, keys, tables):
    root = f"{data_dir}/{tables}"
    assert_same(job(spark, root), root, sql, keys, rel=1e-6, abs_=1e-7)


def test_distinct_values_are_compared_in_narrow_rows(spark):
    """A place for each column in every row would take memory with the number of columns."""
    rows = [(0.0, "a", None), (-0.0, "A", None), (float("nan"), "a ", None), (None, "a", None)]
    made = operators.distinct_counts(spark.createDataFrame(rows, "x double, y string, z timestamp"))
    assert sorted(map(tuple, made.collect())) == [("x", 1), ("y", 3), ("z", 0)]
    assert "Expand" not in made._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, operators.distinct_counts(spark.createDataFrame([], "x double")).collect())) == [("x", 0)]
