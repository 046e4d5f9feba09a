SELECT
    device_id,
    max(last_seen_timestamp) AS device_last_seen,
    bool_or(runtime_history_empty) AS runtime_history_empty,
    avg(runtime_minutes) AS runtime_30day_avg
FROM clean_device_telemetry
WHERE device_id IS NOT NULL
GROUP BY device_id
