WITH weather AS (
    SELECT iso_market, period AS day, avg(avg_temperature_f) AS degrees FROM ingest_grid_demand GROUP BY ALL
), days AS (
    SELECT utility_account_id, meter_id, day, degrees, 4 * avg(usage_kwh) AS kw
    FROM ordinary_history
    JOIN first_signup_per_account USING (utility_account_id)
    JOIN weather USING (iso_market, day)
    WHERE degrees IS NOT NULL
    GROUP BY ALL
), lines AS (
    SELECT utility_account_id, meter_id, regr_slope(kw, degrees) AS slope, regr_intercept(kw, degrees) AS intercept
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 10 AND max(degrees) - min(degrees) > 0.001
)
SELECT
    utility_account_id,
    meter_id,
    count(*) AS days_used,
    slope AS kw_per_degree,
    intercept + 75 * slope AS kw_at_75f,
    sqrt(avg(pow(kw - intercept - slope * degrees, 2))) AS rmse_kw
FROM days
JOIN lines USING (utility_account_id, meter_id)
GROUP BY utility_account_id, meter_id, slope, intercept
