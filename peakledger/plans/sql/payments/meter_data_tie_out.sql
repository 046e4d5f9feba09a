WITH settled AS (
    SELECT DISTINCT utility_account_id, event_id, true AS is_settled FROM settlement_reconciliation
), fates AS (
    SELECT
        event_id,
        usage_kwh,
        CASE
            WHEN is_error THEN 'error'
            WHEN is_settled AND is_event_window IN (0, 1) THEN 'settled'
            ELSE 'unsettled'
        END AS fate
    FROM clean_meter_reads
    LEFT JOIN settled USING (utility_account_id, event_id)
    UNION ALL
    SELECT event_id, NULL, 'raw' FROM meter_reads
)
SELECT
    event_id,
    count(*) FILTER (fate = 'raw') AS raw_rows,
    count(*) FILTER (fate <> 'raw') AS clean_rows,
    raw_rows - clean_rows AS removed_rows,
    count(*) FILTER (fate = 'error') AS error_rows,
    count(*) FILTER (fate = 'settled') AS settled_rows,
    count(*) FILTER (fate = 'unsettled') AS unsettled_rows,
    coalesce(fsum(usage_kwh) FILTER (fate = 'settled'), 0) AS settled_kwh,
    coalesce(fsum(usage_kwh) FILTER (fate = 'unsettled'), 0) AS unsettled_kwh
FROM fates
GROUP BY event_id
