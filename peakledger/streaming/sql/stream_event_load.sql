SELECT
    event_id,
    time_bucket(INTERVAL 15 MINUTE, local_ts) AS window_start,
    count(*) AS read_count,
    fsum(usage_kwh) AS total_kwh,
    4 * favg(usage_kwh) AS avg_kw
FROM (SELECT DISTINCT utility_account_id, meter_id, event_id, local_ts, usage_kwh FROM keyed_reads WHERE usage_kwh >= 0)
GROUP BY ALL
