SELECT
    CASE WHEN regexp_full_match(period, '\d{4}-\d\d-\d\d') THEN try_cast(period AS DATE) END AS period,
    nullif(iso_market, '') AS iso_market,
    nullif(region, '') AS region,
    CASE WHEN isfinite(demand_mwh) THEN demand_mwh END AS demand_mwh,
    CASE WHEN isfinite(avg_temperature_f) THEN avg_temperature_f END AS avg_temperature_f
FROM grid_demand
