SELECT
    utility_account_id, meter_id, event_id, interval_start_local, is_event_window, usage_kwh,
    avg(usage_kwh) OVER (
        PARTITION BY utility_account_id, meter_id, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS typical_kwh
FROM clean_meter_reads
WHERE usage_kwh >= 0
QUALIFY typical_kwh IS NOT NULL AND round(usage_kwh - 5 * greatest(typical_kwh, 0.1), 12) > 0
