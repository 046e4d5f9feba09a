-- Cleaned sign-ups with their opt-out date parsed and the snapshot date attached.
WITH texts AS (
    SELECT *, regexp_replace(opt_out_date, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS day FROM clean_portal_signups
)
SELECT
    * EXCLUDE (day),
    CASE
        WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_cast(day AS DATE)
        WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%m/%d/%Y')::DATE
    END AS opt_out_day,
    max(enrollment_date) OVER () AS as_of
FROM texts
