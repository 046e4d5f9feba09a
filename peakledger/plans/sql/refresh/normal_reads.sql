-- Raw reads with empty and non-finite values as null, and the local time parsed.
SELECT
    nullif(utility_account_id, '') AS utility_account_id,
    nullif(meter_id, '') AS meter_id,
    nullif(interval_start_local, '') AS interval_start_local,
    CASE WHEN regexp_full_match(interval_start_local, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(interval_start_local, '%Y-%m-%d %H:%M:%S')
    END AS local_ts,
    nullif(interval_start_utc, '') AS utc_text,
    CASE WHEN isfinite(usage_kwh) THEN usage_kwh END AS usage_kwh,
    nullif(data_quality_flag, '') AS data_quality_flag,
    event_id,
    is_event_window,
    nullif(source_file, '') AS source_file,
    received_at
FROM meter_reads
