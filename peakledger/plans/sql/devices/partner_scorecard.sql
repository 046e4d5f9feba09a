SELECT
    partner_name,
    count(*) AS total_devices,
    round(avg(device_age_days)::DECIMAL(30, 9))::DOUBLE AS avg_device_age_days,
    round(avg(100 * online_last_7d::INT)::DECIMAL(30, 9), 1)::DOUBLE AS pct_online_7d,
    max(revenue_share_pct) AS revenue_share_pct,
    coalesce(max(trend), 'stable_or_growing') AS trend
FROM device_health
LEFT JOIN partner_trend USING (partner_name)
WHERE partner_name IS NOT NULL
GROUP BY partner_name
