-- One row per thermostat document in a readable response.
WITH lists AS (
    SELECT response_id, fetched_at, json_extract(CASE WHEN json_valid(body) THEN body END, '$.devices[*]') AS devices
    FROM device_payloads
), elements AS (
    SELECT response_id, fetched_at, generate_subscripts(devices, 1) AS place, unnest(devices) AS doc FROM lists
)
SELECT
    response_id,
    fetched_at,
    place,
    doc ->> 'device_id' AS raw_id,
    replace(doc ->> 'device_id', '_', '-') AS device_id,
    doc ->> 'firmware_version' AS firmware_version,
    make_timestamp(try_cast(doc ->> 'last_seen_timestamp' AS BIGINT) * 1000000) AS last_seen_timestamp,
    try_cast(doc ->> 'battery_level' AS INT) AS battery_level,
    doc ->> 'connectivity_status' AS connectivity_status,
    doc ->> '$.location.zip' AS location_zip,
    doc ->> '$.location.state' AS location_state,
    try_cast(doc ->> '$.location.lat' AS DOUBLE) AS location_lat,
    try_cast(doc ->> '$.location.lon' AS DOUBLE) AS location_lon,
    coalesce(json_extract(doc, '$.runtime_history[*]'), []) AS history
FROM elements
