"""Each job with a SQL statement of its result is compared with DuckDB over the same
tables, on the regular tables and on the small table set with nulls and repeats."""

import pytest

from fleetcast.plans import forecasting, history_reports, ingest, topic_reports
from tests.frames import assert_same

CASES = [
    (forecasting.monitor_history, forecasting.MONITOR_HISTORY_SQL),
    (forecasting.device_alert_summary, forecasting.DEVICE_ALERT_SUMMARY_SQL),
    (forecasting.alert_episodes, forecasting.ALERT_EPISODES_SQL),
    (forecasting.alert_rate_hourly, forecasting.ALERT_RATE_HOURLY_SQL),
    (forecasting.forecast_backtest, forecasting.FORECAST_BACKTEST_SQL),
    (forecasting.forecast_error_by_device, forecasting.FORECAST_ERROR_BY_DEVICE_SQL),
    (forecasting.training_sequences, forecasting.TRAINING_SEQUENCES_SQL),
    (forecasting.holdout_sequence, forecasting.HOLDOUT_SEQUENCE_SQL),
    (forecasting.trailing_windows, forecasting.TRAILING_WINDOWS_SQL),
    (history_reports.drop_training_channels, history_reports.DROP_TRAINING_CHANNELS_SQL),
    (history_reports.active_snapshots, history_reports.ACTIVE_SNAPSHOTS_SQL),
    (history_reports.snapshot_totals, history_reports.SNAPSHOT_TOTALS_SQL),
    (history_reports.threshold_alerts, history_reports.THRESHOLD_ALERTS_SQL),
    (history_reports.channel_series, history_reports.CHANNEL_SERIES_SQL),
    (history_reports.device_health_daily, history_reports.DEVICE_HEALTH_DAILY_SQL),
    (history_reports.channel_profile, history_reports.CHANNEL_PROFILE_SQL),
    (history_reports.record_counts, history_reports.RECORD_COUNTS_SQL),
    (history_reports.latest_snapshot, history_reports.LATEST_SNAPSHOT_SQL),
    (history_reports.head_snapshots, history_reports.HEAD_SNAPSHOTS_SQL),
    (history_reports.training_series, history_reports.TRAINING_SERIES_SQL),
    (history_reports.shift_target, history_reports.SHIFT_TARGET_SQL),
    (history_reports.time_ordered_export, history_reports.TIME_ORDERED_EXPORT_SQL),
    (ingest.dedupe_readings, ingest.DEDUPE_READINGS_SQL),
    (ingest.cast_tag_values, ingest.CAST_TAG_VALUES_SQL),
    (ingest.pivot_conflicts, ingest.PIVOT_CONFLICTS_SQL),
    (ingest.tag_inventory, ingest.TAG_INVENTORY_SQL),
    (ingest.file_summary, ingest.FILE_SUMMARY_SQL),
    (ingest.parse_timestamps, ingest.PARSE_TIMESTAMPS_SQL),
    (ingest.reading_quality_report, ingest.READING_QUALITY_REPORT_SQL),
    (ingest.build_snapshots, ingest.BUILD_SNAPSHOTS_SQL),
    (topic_reports.duplicate_messages, topic_reports.DUPLICATE_MESSAGES_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, tables, job, sql):
    base = f"{data_root}/{tables}"
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (history_reports.device_health_daily, history_reports.DEVICE_HEALTH_DAILY_SQL),
        (forecasting.alert_rate_hourly, forecasting.ALERT_RATE_HOURLY_SQL),
        (history_reports.training_series, history_reports.TRAINING_SERIES_SQL),
        (ingest.parse_timestamps, ingest.PARSE_TIMESTAMPS_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_results_do_not_depend_on_session_time_zone(spark, data_root, job, sql):
    base = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(job(spark, base), base, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
