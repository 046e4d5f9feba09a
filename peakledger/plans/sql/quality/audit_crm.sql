WITH records AS (
    SELECT 1 FROM crm_customers
    UNION ALL SELECT 1 FROM crm_enrollments
    UNION ALL SELECT 1 FROM crm_programs
    UNION ALL SELECT 1 FROM crm_partners
    UNION ALL SELECT 1 FROM dr_events
), counts(kind, metric, n) AS (
    SELECT 'rows', unnest(['rows_in', 'rows_out']), count(*) FROM records
    UNION ALL SELECT 'found', 'shared_emails', count(*) FROM clean_crm_customers WHERE duplicate_customer_flag
    UNION ALL SELECT 'found', 'short_accounts', count(*) FROM crm_customers
        WHERE utility_account_number IS NULL OR length(utility_account_number) < 10
    UNION ALL SELECT 'found', 'capacities_with_unit', count(*) FROM crm_enrollments WHERE capacity_kw ILIKE '%kw%'
    UNION ALL SELECT 'found', 'dates_with_time', count(*) FROM crm_enrollments WHERE contains(enrolled_date, 'T')
    UNION ALL SELECT 'review', 'enrollments_with_notes', count(*) FROM crm_enrollments WHERE length(notes) > 0
)
SELECT 'crm' AS source, * FROM counts
