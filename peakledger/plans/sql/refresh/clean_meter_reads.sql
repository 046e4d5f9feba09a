SELECT
    utility_account_id,
    meter_id,
    interval_start_local,
    local_ts,
    interval_start_utc,
    usage_kwh,
    data_quality_flag,
    event_id,
    is_event_window,
    source_file,
    coalesce(usage_kwh < 0, false) AS is_error,
    CASE WHEN utility_account_id IS NOT NULL AND event_id IS NOT NULL
        THEN 24 * count(DISTINCT meter_id) OVER delivery
    END AS intervals_expected,
    CASE WHEN utility_account_id IS NOT NULL AND event_id IS NOT NULL THEN count(*) OVER delivery END
        AS intervals_actual
FROM surviving_reads
WINDOW delivery AS (PARTITION BY utility_account_id, event_id, source_file)
