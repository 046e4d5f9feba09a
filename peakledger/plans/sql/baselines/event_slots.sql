WITH bounded AS (
    SELECT
        *,
        (min(local_ts) OVER meter_event)::DATE AS event_date,
        min(local_ts) FILTER (is_event_window = 1) OVER meter_event AS event_start,
        max(local_ts) FILTER (is_event_window = 1) OVER meter_event + INTERVAL 15 MINUTE AS event_end
    FROM clean_meter_reads
    WHERE utility_account_id IS NOT NULL AND meter_id IS NOT NULL AND event_id IS NOT NULL AND local_ts IS NOT NULL
    WINDOW meter_event AS (PARTITION BY utility_account_id, meter_id, event_id)
)
SELECT
    utility_account_id,
    meter_id,
    event_id,
    if(is_event_window = 1, 'event', 'morning') AS phase,
    strftime(local_ts, '%H:%M') AS slot,
    event_date,
    event_start,
    event_end,
    avg(usage_kwh) AS actual_kwh
FROM bounded
WHERE is_event_window = 1
    OR (is_event_window = 0 AND local_ts >= event_start - INTERVAL 2 HOUR AND local_ts < event_start)
GROUP BY ALL
