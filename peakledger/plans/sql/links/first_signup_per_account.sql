SELECT
    utility_account_id, enrollment_date, device_serial, partner_name, utility_zone, iso_market,
    count(*) OVER account AS signups
FROM clean_portal_signups
WINDOW account AS (PARTITION BY utility_account_id)
QUALIFY row_number() OVER (account ORDER BY enrollment_date, device_serial, partner_name, utility_zone, iso_market) = 1
