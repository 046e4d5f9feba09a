WITH thresholds AS (
    SELECT iso_market, quantile_cont(demand_mwh, 0.9) AS peak_threshold
    FROM ingest_grid_demand
    WHERE period BETWEEN DATE '2024-06-01' AND DATE '2024-09-30'
    GROUP BY iso_market
)
SELECT
    iso_market,
    period,
    avg(demand_mwh) AS demand_mwh,
    peak_threshold,
    coalesce(bool_or(demand_mwh >= peak_threshold), false) AS is_peak
FROM ingest_grid_demand
LEFT JOIN thresholds USING (iso_market)
WHERE iso_market IS NOT NULL AND period IS NOT NULL
GROUP BY iso_market, period, peak_threshold
