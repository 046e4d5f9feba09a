-- Every raw sign-up in its cleaned form, before repeated rows are removed.
WITH present AS (
    SELECT
        CASE WHEN COLUMNS(* EXCLUDE (annual_incentive_paid))
            NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
        THEN COLUMNS(* EXCLUDE (annual_incentive_paid)) END,
        annual_incentive_paid
    FROM portal_signups
), texts AS (
    SELECT
        *,
        regexp_replace(coalesce(utility_account_id, ''), '\.0$', '') AS account,
        regexp_replace(enrollment_date, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS day,
        lower(regexp_replace(enrollment_status, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS status,
        lower(regexp_replace(signup_incentive_paid, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS paid
    FROM present
)
SELECT
    replace(device_serial, '_', '-') AS device_serial,
    partner_name,
    customer_email,
    account AS utility_account_id,
    utility_zone,
    iso_market,
    thermostat_model,
    CASE
        WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_cast(day AS DATE)
        WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%m/%d/%Y')::DATE
    END AS enrollment_date,
    CASE
        WHEN regexp_matches(opt_out_date, '[^\s\pZ]') THEN 'opted_out'
        WHEN status = 'enrolled' THEN 'active'
        WHEN status IN ('pending', 'suspended') THEN 'inactive'
        ELSE status
    END AS enrollment_status,
    opt_out_date,
    CASE WHEN paid IN ('true', '1', 'yes') THEN true WHEN paid IN ('false', '0', 'no') THEN false END
        AS signup_incentive_paid,
    annual_incentive_paid,
    length(account) < 10 AS missing_leading_zero_flag
FROM texts
