"""Each job equals its reference SQL (DuckDB) on the same tables."""

import pytest

from compare import compare, data_dir
from tideline.plans import archive, cdc, members, sensors, stores, words
from tideline.plans import reference_sql as ref

CASES = {
    "parsed_readings": (sensors.parse_sensor_readings, ref.PARSED_READINGS_SQL),
    "malformed_records": (sensors.sensor_reading_quarantine, ref.MALFORMED_RECORDS_SQL),
    "threshold_tags": (sensors.sensor_threshold_tags, ref.THRESHOLD_TAGS_SQL),
    "threshold_routes": (sensors.sensor_threshold_routing, ref.THRESHOLD_ROUTES_SQL),
    "daily_profile": (sensors.sensor_daily_profile, ref.DAILY_PROFILE_SQL),
    "late_readings": (sensors.sensor_late_readings, ref.LATE_READINGS_SQL),
    "sliding_min_seconds": (sensors.sensor_sliding_min, ref.SLIDING_MIN_SECONDS_SQL),
    "sliding_min_hours": (sensors.sensor_sliding_min_hourly, ref.SLIDING_MIN_HOURS_SQL),
    "sliding_min_append_time": (sensors.sensor_sliding_min_append_time,
                                ref.SLIDING_MIN_APPEND_TIME_SQL),
    "first_time_last_value": (sensors.sensor_first_time_last_value, ref.FIRST_TIME_LAST_VALUE_SQL),
    "rolling_per_record": (sensors.sensor_rolling_per_record, ref.ROLLING_PER_RECORD_SQL),
    "csv_export": (sensors.sensor_csv_export, ref.CSV_EXPORT_SQL),
    "indexed_readings": (sensors.sensor_index_stream, ref.INDEXED_READINGS_SQL),
    "last_temperature": (sensors.sensor_last_temperature_sql, ref.LAST_TEMPERATURE_SQL),
    "ingested_readings": (sensors.sensor_readings_ingest, ref.INGESTED_READINGS_SQL),
    "stream_progress": (archive.sensor_stream_progress, ref.STREAM_PROGRESS_SQL),
    "suffix_relay": (archive.topic_suffix_relay, ref.SUFFIX_RELAY_SQL),
    "published_windows": (sensors.sensor_windows_published, ref.PUBLISHED_WINDOWS_SQL),
    "outages": (sensors.sensor_outages, ref.OUTAGES_SQL),
    "rolling_stream": (sensors.sensor_rolling_stream, ref.ROLLING_PER_RECORD_SQL),
    "offset_gaps": (archive.topic_offset_gaps, ref.OFFSET_GAPS_SQL),
    "sensor_archive": (archive.topic_archive_two_tables, ref.SENSOR_ARCHIVE_SQL),
    "binlog_archive": (archive.binlog_archive, ref.BINLOG_ARCHIVE_SQL),
    "word_counts": (words.batch_word_count, ref.WORD_COUNTS_SQL),
    "running_word_counts": (words.running_word_count, ref.WORD_COUNTS_SQL),
    "top_words": (words.top_words, ref.TOP_WORDS_SQL),
    "word_counts_per_source": (words.word_counts_per_source, ref.WORD_COUNTS_PER_SOURCE_SQL),
    "hourly_max": (sensors.sensor_hourly_max, ref.HOURLY_MAX_SQL),
    "running_per_record": (words.running_word_count_per_record, ref.RUNNING_PER_RECORD_SQL),
    "heavy_hitters": (words.approx_heavy_hitter_words, ref.HEAVY_HITTERS_SQL),
    "running_tokens_stream": (words.running_words_stream, ref.RUNNING_PER_RECORD_SQL),
    "published_word_windows": (words.word_windows_published, ref.PUBLISHED_WORD_WINDOWS_SQL),
    "interval_counts": (words.microbatch_word_count, ref.INTERVAL_COUNTS_SQL),
    "sliding_counts": (words.sliding_word_count, ref.SLIDING_COUNTS_SQL),
    "archived_lines": (words.word_lines_archive, ref.ARCHIVED_LINES_SQL),
    "precombined_members": (members.member_precombine, ref.PRECOMBINED_MEMBERS_SQL),
    "initial_load": (members.member_initial_load, ref.INITIAL_LOAD_SQL),
    "final_members": (members.member_table_maintenance, ref.FINAL_MEMBERS_SQL),
    "member_partition_counts": (members.member_partition_counts, ref.MEMBER_PARTITION_COUNTS_SQL),
    "member_partitions": (members.member_catalog_partitions, ref.MEMBER_PARTITIONS_SQL),
    "index_counts": (stores.index_document_counts, ref.INDEX_COUNTS_SQL),
    "emp_dept": (stores.index_field_scan, ref.EMP_DEPT_SQL),
    "change_log_audit": (cdc.cdc_log_audit, ref.CHANGE_LOG_AUDIT_SQL),
    "accounts_table": (cdc.cdc_accounts_table, ref.ACCOUNTS_TABLE_SQL),
    "shipments_table": (cdc.cdc_shipments_table, ref.SHIPMENTS_TABLE_SQL),
    "shipment_legs_table": (cdc.cdc_shipment_legs_table, ref.SHIPMENT_LEGS_TABLE_SQL),
}

# The odd copy of the tables (nulls, repeated rows and keys) for the batch jobs.
ODD = ["running_tokens_stream", "published_word_windows", "offset_gaps", "published_windows", "outages", "rolling_stream", "parsed_readings", "hourly_max", "word_counts_per_source", "malformed_records", "daily_profile", "late_readings",
       "sliding_min_hours", "rolling_per_record", "word_counts", "top_words",
       "running_per_record", "precombined_members", "final_members", "index_counts",
       "emp_dept", "change_log_audit", "accounts_table", "shipment_legs_table"]


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_equals_reference_sql(spark, case):
    job, sql = CASES[case]
    root = data_dir("sf0.01")
    only_spark, only_sql = compare(job(spark, root), sql, root)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])


@pytest.mark.parametrize("case", ODD)
def test_job_equals_reference_sql_on_odd_rows(spark, case):
    job, sql = CASES[case]
    root = data_dir("odd")
    only_spark, only_sql = compare(job(spark, root), sql, root)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
