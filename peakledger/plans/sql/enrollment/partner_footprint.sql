WITH areas AS (
    SELECT *, 'market' AS area_type, iso_market AS area FROM clean_portal_signups
    UNION ALL
    SELECT *, 'zone', utility_zone FROM clean_portal_signups
)
SELECT
    partner_name,
    area_type,
    area,
    count(*) AS signups,
    count(device_serial) AS devices,
    count(*) FILTER (enrollment_status = 'active') AS active
FROM areas
WHERE partner_name IS NOT NULL AND area IS NOT NULL
GROUP BY ALL
