SELECT
    utility_account_id,
    meter_id,
    event_id,
    coalesce(sum(actual_kwh) FILTER (phase = 'morning'), 0) AS actual_morning_kwh,
    coalesce(sum(baseline_kwh) FILTER (phase = 'morning'), 0) AS baseline_morning_kwh,
    if(baseline_morning_kwh > 0, least(greatest(actual_morning_kwh / baseline_morning_kwh, 0.8), 1.2), 1)
        AS adjustment_factor
FROM slot_baseline
GROUP BY utility_account_id, meter_id, event_id
