-- The value of each meter's slot on each ordinary day.
SELECT utility_account_id, meter_id, day, slot, avg(usage_kwh) AS kwh, bool_or(data_quality_flag = 'E') AS estimated
FROM ordinary_history
GROUP BY ALL
