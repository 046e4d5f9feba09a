SELECT
    utility_zone,
    iso_market,
    count(usage_kwh) AS total_reads,
    count(*) FILTER (data_quality_flag = 'A') AS actual_reads,
    count(*) FILTER (data_quality_flag = 'E') AS estimated_reads,
    100 * estimated_reads / nullif(total_reads, 0) AS pct_estimated,
    100 - pct_estimated AS quality_score
FROM clean_meter_reads
JOIN first_signup_per_account USING (utility_account_id)
WHERE utility_zone IS NOT NULL AND iso_market IS NOT NULL
GROUP BY utility_zone, iso_market
ORDER BY quality_score NULLS LAST, utility_zone, iso_market
LIMIT 8
