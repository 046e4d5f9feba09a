SELECT
    utility_account_id, meter_id, event_id, local_ts, usage_kwh, data_quality_flag, is_event_window, source_file,
    received_at, min(received_at) OVER same_read AS first_received_at
FROM keyed_reads
WINDOW same_read AS (PARTITION BY utility_account_id, meter_id, event_id, local_ts)
QUALIFY row_number() OVER (
    same_read ORDER BY received_at DESC, source_file DESC, usage_kwh DESC, data_quality_flag DESC, is_event_window DESC
) = 1
