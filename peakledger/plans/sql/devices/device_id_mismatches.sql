WITH portal AS (
    SELECT DISTINCT device_serial AS id, upper(regexp_replace(id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS loose
    FROM clean_portal_signups WHERE id IS NOT NULL
), service AS (
    SELECT DISTINCT device_id AS id, upper(regexp_replace(id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS loose
    FROM clean_device_telemetry WHERE id IS NOT NULL
), not_found AS (
    SELECT replace(unnest(json_extract_string(if(json_valid(body), body, NULL), '$.missing[*]')), '_', '-') AS id
    FROM device_payloads
), strays AS (
    SELECT id, 'portal_only' AS side, loose IN (SELECT loose FROM service) AS near_match
    FROM portal ANTI JOIN service USING (id)
    UNION ALL
    SELECT id, 'telemetry_only', loose IN (SELECT loose FROM portal)
    FROM service ANTI JOIN portal USING (id)
)
SELECT id AS device_id, side, near_match, coalesce(id IN (SELECT id FROM not_found), false) AS reported_missing
FROM strays
