SELECT device_id, runtime_date, runtime_minutes, setpoint_delta_f, mode, responded_to_event, fetched_at
FROM device_days
WHERE device_id IS NOT NULL AND runtime_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id, runtime_date ORDER BY fetched_at DESC, response_id DESC, place DESC, entry_place DESC
) = 1
