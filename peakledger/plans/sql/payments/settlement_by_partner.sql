SELECT
    coalesce(partner_name, 'Unknown') AS segment,
    count(*) AS events_participated,
    round(avg(avg_kw_reduced::DECIMAL(30, 4))::DECIMAL(30, 11), 3)::DOUBLE AS avg_kw_reduced,
    round(coalesce(fsum(incentive_usd), 0)::DECIMAL(30, 8), 2)::DOUBLE AS total_incentive_usd,
    count(*) FILTER (negative_reduction) AS negative_cases
FROM meter_incentives
JOIN meter_performance USING (utility_account_id, meter_id, event_id)
LEFT JOIN first_signup_per_account USING (utility_account_id)
GROUP BY segment
