SELECT
    device_id,
    count(*) OVER device AS documents,
    fetched_at,
    firmware_version,
    connectivity_status,
    battery_level,
    max(last_seen_timestamp) OVER device AS last_seen
FROM device_documents
WHERE device_id IS NOT NULL
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (device ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
