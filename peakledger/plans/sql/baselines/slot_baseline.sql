WITH chosen AS (
    SELECT l.utility_account_id, l.meter_id, l.event_id, h.slot, h.kwh
    FROM lookback_days l
    JOIN history_slots h
        ON h.utility_account_id = l.utility_account_id AND h.meter_id = l.meter_id AND h.day = l.lookback_date
    WHERE l.selected
)
SELECT
    utility_account_id, meter_id, event_id, phase, slot,
    count(kwh) AS days_used, avg(kwh) AS baseline_kwh, actual_kwh
FROM event_slots
LEFT JOIN chosen USING (utility_account_id, meter_id, event_id, slot)
GROUP BY ALL
