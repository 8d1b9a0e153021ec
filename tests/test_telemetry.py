from docflow.plans import telemetry_jobs as J
from tests.oracle import assert_same, duck


def test_recent_readings_matches_sql(spark, sf):
    assert_same(J.device_recent_readings(spark, sf), duck(sf), J.DEVICE_RECENT_READINGS_SQL)


def test_recent_readings_on_odd_rows(spark, odd):
    assert_same(J.device_recent_readings(spark, odd), duck(odd), J.DEVICE_RECENT_READINGS_SQL)


def test_readings_in_range(spark, sf):
    assert_same(J.device_readings_in_range(spark, sf), duck(sf), J.DEVICE_READINGS_IN_RANGE_SQL)


def test_latest_as_of(spark, sf):
    assert_same(J.device_latest_as_of(spark, sf), duck(sf), J.DEVICE_LATEST_AS_OF_SQL)


def test_interval_counts(spark, sf):
    assert_same(J.telemetry_interval_counts(spark, sf), duck(sf), J.TELEMETRY_INTERVAL_COUNTS_SQL)


def test_duplicate_report(spark, odd):
    assert_same(J.telemetry_duplicate_report(spark, odd), duck(odd), J.TELEMETRY_DUPLICATE_REPORT_SQL)


def test_last_day_and_pages(spark, sf):
    con = duck(sf)
    assert_same(J.telemetry_last_day(spark, sf), con, J.TELEMETRY_LAST_DAY_SQL)
    assert_same(J.device_keyset_page(spark, sf), con, J.DEVICE_KEYSET_PAGE_SQL)
    assert_same(J.telemetry_newest_readings(spark, sf), con, J.TELEMETRY_NEWEST_READINGS_SQL)


def test_timestamp_repair(spark, odd, tmp_path):
    out = J.telemetry_timestamp_repair(spark, odd, out_dir=str(tmp_path))
    assert_same(out, duck(odd), J.TELEMETRY_TIMESTAMP_REPAIR_SQL)
