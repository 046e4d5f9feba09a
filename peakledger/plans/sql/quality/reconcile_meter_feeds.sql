WITH spans AS (
    SELECT utility_account_id, meter_id, event_id, min(local_ts) AS first_ts, max(local_ts) AS last_ts
    FROM upsert_resubmitted_reads
    GROUP BY ALL
), in_history AS (
    SELECT utility_account_id, meter_id, event_id, interval_start_local AS local_ts, avg(usage_kwh) AS history_value
    FROM spans
    JOIN meter_history USING (utility_account_id, meter_id)
    WHERE interval_start_local BETWEEN first_ts AND last_ts AND isfinite(usage_kwh)
    GROUP BY ALL
), compared AS (
    SELECT
        utility_account_id, meter_id, event_id, usage_kwh AS file_value, history_value,
        floor(abs(usage_kwh - history_value) * 1e6 + 0.5000001) AS millionths_apart
    FROM upsert_resubmitted_reads
    FULL JOIN in_history USING (utility_account_id, meter_id, event_id, local_ts)
)
SELECT
    utility_account_id,
    meter_id,
    event_id,
    count(*) FILTER (millionths_apart <= 1000) AS agreeing,
    count(*) FILTER (millionths_apart > 1000) AS differing,
    count(file_value) FILTER (history_value IS NULL) AS file_only,
    count(history_value) FILTER (file_value IS NULL) AS history_only,
    sum(file_value) FILTER (history_value IS NOT NULL) AS file_kwh,
    sum(history_value) FILTER (file_value IS NOT NULL) AS history_kwh
FROM compared
GROUP BY ALL
