WITH adjusted AS (
    SELECT *, baseline_kwh * adjustment_factor AS expected
    FROM slot_baseline
    JOIN morning_adjustment USING (utility_account_id, meter_id, event_id)
    WHERE phase = 'event' AND actual_kwh IS NOT NULL
)
SELECT
    utility_account_id,
    meter_id,
    event_id,
    slot,
    round(expected::DECIMAL(30, 11), 4)::DOUBLE AS cbl_kwh,
    round(a.actual_kwh::DECIMAL(30, 11), 4)::DOUBLE AS actual_kwh,
    round((expected - a.actual_kwh)::DECIMAL(30, 11), 4)::DOUBLE AS reduction_kwh,
    round(((expected - a.actual_kwh) / 0.25)::DECIMAL(30, 11), 4)::DOUBLE AS reduction_kw
FROM adjusted a
