WITH counts(kind, metric, n) AS (
    SELECT 'rows', 'rows_in', count(*) FROM portal_signups
    UNION ALL SELECT 'rows', 'rows_out', count(*) FROM clean_portal_signups
    UNION ALL SELECT 'found', 'recognised_dates', count(*) FROM portal_signups
        WHERE regexp_replace(enrollment_date, '\d', '0', 'g') IN ('0000-00-00', '00/00/0000')
    UNION ALL SELECT 'found', 'status_variants', count(*) FROM portal_signups
        WHERE enrollment_status IN ('ACTIVE', 'Active', 'Enrolled', 'enrolled')
    UNION ALL SELECT 'found', 'underscore_serials', count(*) FROM portal_signups WHERE contains(device_serial, '_')
    UNION ALL SELECT 'found', 'boolean_spellings', count(*) FROM portal_signups
        WHERE lower(signup_incentive_paid) IN ('true', '1', 'yes', 'false', '0', 'no')
    UNION ALL SELECT 'found', 'short_accounts', count(*) FROM standard_signups WHERE missing_leading_zero_flag
    UNION ALL SELECT 'found', 'duplicate_rows', count(*)
        FROM (SELECT 1 FROM standard_signups s QUALIFY count(*) OVER (PARTITION BY s) > 1)
    UNION ALL SELECT 'fixed', 'dates_parsed', count(enrollment_date) FROM standard_signups
    UNION ALL SELECT 'fixed', 'statuses_mapped', count(*) FROM portal_signups
        WHERE lower(enrollment_status) IN ('active', 'enrolled')
    UNION ALL SELECT 'fixed', 'duplicates_removed', count(*) - (SELECT count(*) FROM clean_portal_signups)
        FROM portal_signups
    UNION ALL SELECT 'review', 'missing_emails', count(*) - count(customer_email) FROM clean_portal_signups
    UNION ALL SELECT 'review', 'missing_dates', count(*) - count(enrollment_date) FROM clean_portal_signups
    UNION ALL SELECT 'review', 'missing_statuses', count(*) - count(enrollment_status) FROM clean_portal_signups
    UNION ALL SELECT 'review', 'missing_serials', count(*) - count(device_serial) FROM clean_portal_signups
)
SELECT 'portal' AS source, * FROM counts
