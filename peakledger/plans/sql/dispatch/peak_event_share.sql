WITH peaks AS (
    SELECT DISTINCT iso_market, period
    FROM ingest_grid_demand
    QUALIFY demand_mwh >= quantile_cont(demand_mwh, 0.9) OVER (PARTITION BY iso_market)
)
SELECT count(*) AS total_events, count(period) AS peak_events
FROM dated_events e
LEFT JOIN peaks p ON p.iso_market = e.iso_market AND p.period = e.event_day
