SELECT DISTINCT
    iso_market,
    utility_name AS utility_zone,
    (SELECT min(enrollment_date) FROM clean_portal_signups) AS min_enrollment_date,
    (SELECT max(enrollment_date) FROM clean_portal_signups) AS max_enrollment_date
FROM crm_programs
WHERE iso_market IN ('LAKEISO', 'RIDGEISO')
