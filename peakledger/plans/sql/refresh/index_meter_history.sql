SELECT interval_start_local::DATE AS interval_date, count(*) AS read_count
FROM meter_history
GROUP BY ALL
