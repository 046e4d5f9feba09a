WITH starts AS (
    SELECT event_id, try_strptime(event_date || ' ' || event_start_time, '%Y-%m-%d %H:%M') AS event_start
    FROM dated_events
    WHERE event_day IS NOT NULL AND regexp_full_match(event_start_time, '\d\d:\d\d') AND event_start IS NOT NULL
), owed AS (
    SELECT *, event_start + to_minutes(15 * unnest(range(-16, 8))) AS local_ts
    FROM (SELECT DISTINCT utility_account_id, meter_id, event_id FROM normal_reads)
    JOIN starts USING (event_id)
    WHERE utility_account_id IS NOT NULL AND meter_id IS NOT NULL
), judged AS (
    SELECT
        utility_account_id, meter_id, event_id, local_ts,
        local_ts >= event_start AS in_event,
        CASE WHEN usage_kwh >= 0 THEN usage_kwh END AS valid_kwh,
        CASE WHEN usage_kwh >= 0 THEN epoch(local_ts) END AS valid_at,
        CASE WHEN was_sent IS NULL THEN 'absent' WHEN usage_kwh IS NULL THEN 'null_usage'
            WHEN usage_kwh < 0 THEN 'negative'
        END AS defect
    FROM owed
    LEFT JOIN (SELECT *, true AS was_sent FROM upsert_resubmitted_reads)
        USING (utility_account_id, meter_id, event_id, local_ts)
), bracketed AS (
    SELECT
        *,
        arg_max(valid_kwh, valid_at) OVER up_to AS kwh_before,
        max(valid_at) OVER up_to AS at_before,
        arg_min(valid_kwh, valid_at) OVER down_to AS kwh_after,
        min(valid_at) OVER down_to AS at_after
    FROM judged
    WINDOW up_to AS (PARTITION BY utility_account_id, meter_id, event_id, in_event ORDER BY local_ts),
        down_to AS (PARTITION BY utility_account_id, meter_id, event_id, in_event ORDER BY local_ts DESC)
), candidates AS (
    SELECT
        *,
        kwh_before + (kwh_after - kwh_before) * (epoch(local_ts) - at_before) / nullif(at_after - at_before, 0)
            AS line_kwh,
        (
            SELECT favg(h.usage_kwh)
            FROM ordinary_history h
            WHERE h.utility_account_id = b.utility_account_id AND h.meter_id = b.meter_id
                AND h.slot = strftime(b.local_ts, '%H:%M') AND b.local_ts::DATE - h.day BETWEEN 1 AND 45
        ) AS usual_kwh
    FROM bracketed b
)
SELECT
    utility_account_id, meter_id, event_id, local_ts,
    coalesce(valid_kwh, line_kwh, usual_kwh) AS usage_kwh,
    CASE WHEN valid_kwh IS NOT NULL THEN 'received' WHEN line_kwh IS NOT NULL THEN 'interpolated'
        WHEN usual_kwh IS NOT NULL THEN 'history' ELSE 'unfilled'
    END AS method,
    defect
FROM candidates
