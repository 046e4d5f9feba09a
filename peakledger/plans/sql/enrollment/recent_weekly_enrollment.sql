SELECT date_trunc('week', enrollment_date)::DATE AS week_start_date, partner_name, count(*) AS devices_enrolled
FROM dated_signups
WHERE partner_name IS NOT NULL AND week_start_date >= as_of - INTERVAL 6 MONTH
GROUP BY ALL
