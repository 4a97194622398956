"""Tests that approximate jobs stay within their error bounds."""

from attrsync.jobs.audit.queries import approx_resend_intervals, approx_sync_reach
from attrsync.jobs.loading.queries import approx_known_customer_filter
from attrsync.plans import activity
from tests.support import to_multiset, query_duckdb

LOG_DATE_SQL = "(update_time AT TIME ZONE 'UTC')::DATE"


def test_reach_estimate_is_within_five_percent(spark, sample_data):
    log_counts = to_multiset(
        query_duckdb(
            sample_data, f"SELECT {LOG_DATE_SQL}, wallet_username FROM audit_log"
        )
    )
    estimates = approx_sync_reach(spark, sample_data).collect()
    assert sorted(row.log_date for row in estimates) == sorted(
        {day for day, _ in log_counts}
    )
    for row in estimates:
        assert row.logged_rows == sum(
            count for (day, _), count in log_counts.items() if day == row.log_date
        )
        for estimate, window_days in ((row.day_customers, 1), (row.week_customers, 7)):
            exact = len(
                {
                    wallet
                    for day, wallet in log_counts
                    if 0 <= (row.log_date - day).days < window_days
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_reach_estimate_is_within_five_percent_at_high_cardinality(spark):
    log_df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS wallet_username",
        "timestamp_seconds(id div 300000 * 6 * 86400) AS update_time",
    )
    _, last_day = activity.estimate_reach(log_df).orderBy("log_date").collect()
    assert (
        abs(last_day.day_customers / 300_000 - 1) < 0.05
        and abs(last_day.week_customers / 400_000 - 1) < 0.05
    )


def test_interval_percentile_rank_error_is_within_half_a_percent(spark, sample_data):
    intervals_pdf = query_duckdb(
        sample_data,
        f"""
        SELECT {LOG_DATE_SQL} AS log_date, epoch_us(update_time) AS micros,
               (micros - lag(micros) OVER (PARTITION BY wallet_username ORDER BY micros)) // 1000000 AS length
        FROM (SELECT DISTINCT wallet_username, update_time FROM audit_log) QUALIFY length IS NOT NULL
        """,
    ).to_pandas()
    estimates = approx_resend_intervals(spark, sample_data).collect()
    assert len(estimates) == intervals_pdf.log_date.nunique()
    for row in estimates:
        durations = intervals_pdf.length[intervals_pdf.log_date == row.log_date]
        assert row.intervals == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            assert (durations == estimate).any()
            assert (durations <= estimate).mean() >= quantile - 0.005 and (
                durations < estimate
            ).mean() <= quantile + 0.005


def test_customer_filter_is_saved_and_has_no_false_negatives(
    spark, sample_data, tmp_path
):
    expected = query_duckdb(
        sample_data,
        """
        SELECT wallet_username, count(*), (wallet_username IN (FROM known_customers)) IS TRUE
        FROM user_accounts WHERE wallet_username IS NOT NULL GROUP BY wallet_username
        """,
    )
    actual = to_multiset(
        approx_known_customer_filter(spark, sample_data, work_dir=str(tmp_path))
    )
    possible_false_positives = {
        (wallet, count, True)
        for wallet, count, known in to_multiset(expected)
        if not known
    }
    mismatches = actual - to_multiset(expected)
    assert actual.total() == expected.num_rows
    assert set(mismatches) <= possible_false_positives and len(
        mismatches
    ) <= 0.02 * len(possible_false_positives)
    assert (tmp_path / "known_customer_filter").is_dir()
