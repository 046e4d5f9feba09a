SELECT utility_account_id, meter_id, event_id, total_cbl_kwh, total_actual_kwh, total_reduction_kwh
FROM meter_performance
WHERE total_reduction_kwh < 0
ORDER BY event_id, utility_account_id, meter_id
LIMIT 20
