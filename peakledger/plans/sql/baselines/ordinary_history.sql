-- Valid history rows of days without an event.
SELECT *, interval_start_local::DATE AS day, strftime(interval_start_local, '%H:%M') AS slot
FROM meter_history
ANTI JOIN dated_events ON event_day = interval_start_local::DATE
WHERE utility_account_id IS NOT NULL AND meter_id IS NOT NULL AND interval_start_local IS NOT NULL
    AND isfinite(usage_kwh) AND usage_kwh >= 0
