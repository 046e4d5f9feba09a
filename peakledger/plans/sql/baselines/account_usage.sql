SELECT
    utility_account_id,
    count(*) AS events_participated,
    avg(kw_reduced) AS avg_kw_reduced_per_event,
    fsum(event_usage_kwh) AS total_event_usage_kwh,
    fsum(baseline_usage_kwh) AS total_baseline_usage_kwh
FROM event_usage
GROUP BY utility_account_id
