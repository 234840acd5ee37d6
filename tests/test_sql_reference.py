"""Each deterministic job equals its reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from costforest.plans import ingestion, messaging, modelling, repairs, reports, scoring, streams, withdrawal

from sql_check import compare, data_folder

CASES = [
    (ingestion.ingest_landing_files, ingestion.INGEST_LANDING_FILES_SQL),
    (ingestion.csv_scan, ingestion.CSV_SCAN_SQL),
    (ingestion.validate_training_rows, ingestion.VALIDATE_TRAINING_ROWS_SQL),
    (ingestion.training_row_quarantine, ingestion.TRAINING_ROW_QUARANTINE_SQL),
    (ingestion.scoring_row_validation, ingestion.SCORING_ROW_VALIDATION_SQL),
    (ingestion.landing_file_inventory, ingestion.LANDING_FILE_INVENTORY_SQL),
    (ingestion.scoring_rejections_by_file, ingestion.SCORING_REJECTIONS_BY_FILE_SQL),
    (ingestion.late_file_arrivals, ingestion.LATE_FILE_ARRIVALS_SQL),
    (ingestion.daily_file_arrivals, ingestion.DAILY_FILE_ARRIVALS_SQL),
    (ingestion.training_set_growth, ingestion.TRAINING_SET_GROWTH_SQL),
    (ingestion.repeated_file_lines, ingestion.REPEATED_FILE_LINES_SQL),
    (ingestion.column_profile, ingestion.COLUMN_PROFILE_SQL),
    (ingestion.category_frequencies, ingestion.CATEGORY_FREQUENCIES_SQL),
    (ingestion.dedupe_training_records, ingestion.DEDUPE_TRAINING_RECORDS_SQL),
    (ingestion.cast_columns, ingestion.CAST_COLUMNS_SQL),
    (ingestion.drop_columns, ingestion.DROP_COLUMNS_SQL),
    (repairs.repair_training_rows, repairs.REPAIR_TRAINING_ROWS_SQL),
    (withdrawal.withdraw_landing_files, withdrawal.WITHDRAW_LANDING_FILES_SQL),
    (reports.smoker_uplift_by_age_band, reports.SMOKER_UPLIFT_BY_AGE_BAND_SQL),
    (reports.top_expense_records, reports.TOP_EXPENSE_RECORDS_SQL),
    (reports.bmi_histogram, reports.BMI_HISTOGRAM_SQL),
    (reports.scoring_vs_training_drift, reports.SCORING_VS_TRAINING_DRIFT_SQL),
    (reports.expense_by_region, reports.EXPENSE_BY_REGION_SQL),
    (reports.expense_summary_by_group, reports.EXPENSE_SUMMARY_BY_GROUP_SQL),
    (reports.expense_outliers, reports.EXPENSE_OUTLIERS_SQL),
    (reports.expense_outliers_by_file, reports.EXPENSE_OUTLIERS_BY_FILE_SQL),
    (reports.unseen_category_handling, reports.UNSEEN_CATEGORY_HANDLING_SQL),
    (modelling.index_categories, modelling.INDEX_CATEGORIES_SQL),
    (modelling.fit_feature_encoding, modelling.FIT_FEATURE_ENCODING_SQL),
    (modelling.one_hot_encode, modelling.ONE_HOT_ENCODE_SQL),
    (modelling.assemble_features, modelling.ASSEMBLE_FEATURES_SQL),
    (modelling.keyed_train_test_split, modelling.KEYED_TRAIN_TEST_SPLIT_SQL),
    (modelling.split_metrics_group_mean, modelling.SPLIT_METRICS_GROUP_MEAN_SQL),
    (scoring.apply_features_scoring, scoring.APPLY_FEATURES_SCORING_SQL),
    (messaging.publish_scoring_rows, messaging.PUBLISH_SCORING_ROWS_SQL),
    (messaging.written_row_count, messaging.WRITTEN_ROW_COUNT_SQL),
    (messaging.decode_messages, messaging.DECODE_MESSAGES_SQL),
    (messaging.timestamp_millis, messaging.TIMESTAMP_MILLIS_SQL),
    (messaging.partition_offset_summary, messaging.PARTITION_OFFSET_SUMMARY_SQL),
    (messaging.message_late_arrivals, messaging.MESSAGE_LATE_ARRIVALS_SQL),
    (messaging.message_retry_duplicates, messaging.MESSAGE_RETRY_DUPLICATES_SQL),
    (messaging.message_field_counts, messaging.MESSAGE_FIELD_COUNTS_SQL),
    (messaging.parse_messages, messaging.PARSE_MESSAGES_SQL),
    (messaging.message_parse_errors, messaging.MESSAGE_PARSE_ERRORS_SQL),
    (streams.stream_parse_quarantine, streams.STREAM_PARSE_QUARANTINE_SQL),
    (streams.stream_restart_recovery, streams.STREAM_RESTART_RECOVERY_SQL),
    (streams.stream_dedupe_retries, streams.STREAM_DEDUPE_RETRIES_SQL),
    (streams.messages_per_hour, streams.MESSAGES_PER_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_folder(scale)
    compare(job(spark, folder), sql, folder)
