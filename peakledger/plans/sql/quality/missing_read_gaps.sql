WITH starts AS (
    SELECT event_id, try_strptime(event_date || ' ' || event_start_time, '%Y-%m-%d %H:%M') AS event_start
    FROM dated_events
    WHERE event_day IS NOT NULL AND regexp_full_match(event_start_time, '\d\d:\d\d') AND event_start IS NOT NULL
), owed AS (
    SELECT *, event_start + to_minutes(15 * unnest(range(-16, 8))) AS local_ts
    FROM (SELECT DISTINCT utility_account_id, meter_id, event_id FROM normal_reads)
    JOIN starts USING (event_id)
    WHERE utility_account_id IS NOT NULL AND meter_id IS NOT NULL
), absent AS (
    SELECT
        *,
        local_ts - to_minutes(
            15 * row_number() OVER (PARTITION BY utility_account_id, meter_id, event_id ORDER BY local_ts)
        ) AS run
    FROM owed
    ANTI JOIN normal_reads USING (utility_account_id, meter_id, event_id, local_ts)
)
SELECT
    utility_account_id,
    meter_id,
    event_id,
    min(local_ts) AS gap_start,
    max(local_ts) + INTERVAL 15 MINUTE AS gap_end,
    count(*) AS missing_slots,
    gap_end > event_start AS touches_event
FROM absent
GROUP BY utility_account_id, meter_id, event_id, event_start, run
