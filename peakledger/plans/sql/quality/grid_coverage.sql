SELECT
    count(*) AS row_count,
    min(period) AS first_period,
    max(period) AS last_period,
    coalesce(string_agg(DISTINCT iso_market, ', ' ORDER BY iso_market), '') AS markets
FROM ingest_grid_demand
