WITH cached AS (
    SELECT iso_market, period, avg(demand_mwh) AS cached_mwh, avg(avg_temperature_f) AS avg_temperature_f
    FROM ingest_grid_demand
    WHERE demand_mwh IS NOT NULL
    GROUP BY ALL
), fetched AS (
    SELECT iso_market, period, last(demand_mwh ORDER BY fetched_at, response_id, demand_mwh) AS fetched_mwh
    FROM ingest_grid_payloads
    WHERE demand_mwh IS NOT NULL
    GROUP BY ALL
)
SELECT
    iso_market,
    period,
    coalesce(fetched_mwh, cached_mwh) AS demand_mwh,
    avg_temperature_f,
    if(fetched_mwh IS NULL, 'cache', 'response') AS origin
FROM cached
FULL JOIN fetched USING (iso_market, period)
WHERE iso_market IS NOT NULL AND period IS NOT NULL
