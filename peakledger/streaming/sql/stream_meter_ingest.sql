-- The result of a single batch. Over several batches the keys are the same, and the first to arrive is kept.
SELECT
    utility_account_id, local_ts, usage_kwh, coalesce(usage_kwh < 0, false) AS is_error,
    meter_id, event_id, is_event_window, data_quality_flag, source_file
FROM keyed_reads
QUALIFY row_number() OVER (
    PARTITION BY utility_account_id, local_ts, usage_kwh
    ORDER BY source_file, meter_id, event_id, is_event_window NULLS FIRST, data_quality_flag NULLS FIRST
) = 1
