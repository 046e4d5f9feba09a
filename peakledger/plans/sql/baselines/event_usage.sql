SELECT
    utility_account_id,
    event_id,
    coalesce(fsum(usage_kwh) FILTER (is_event_window = 0), 0) AS baseline_usage_kwh,
    coalesce(fsum(usage_kwh) FILTER (is_event_window = 1), 0) AS event_usage_kwh,
    4 * baseline_usage_kwh / nullif(count(*) FILTER (is_event_window = 0), 0) AS baseline_kw,
    4 * event_usage_kwh / nullif(count(*) FILTER (is_event_window = 1), 0) AS event_kw,
    baseline_kw - event_kw AS kw_reduced
FROM clean_meter_reads
WHERE NOT is_error AND utility_account_id IS NOT NULL AND event_id IS NOT NULL
GROUP BY utility_account_id, event_id
