WITH RECURSIVE called AS (
    SELECT DISTINCT utility_account_id, meter_id, event_date FROM meter_performance
), runs AS (
    SELECT *, 1 AS days FROM called
    UNION ALL
    SELECT called.*, days + 1
    FROM runs
    JOIN called USING (utility_account_id, meter_id)
    WHERE called.event_date = runs.event_date + 1
), longest AS (
    SELECT utility_account_id, meter_id, event_date, max(days) AS day_in_a_row FROM runs GROUP BY ALL
)
SELECT
    day_in_a_row,
    count(*) AS meter_events,
    count(*) FILTER (responded_flag) AS responses,
    100 * responses / meter_events AS response_pct,
    favg(avg_kw_reduced) AS mean_kw_reduced
FROM meter_performance
JOIN longest USING (utility_account_id, meter_id, event_date)
WHERE avg_kw_reduced IS NOT NULL
GROUP BY day_in_a_row
