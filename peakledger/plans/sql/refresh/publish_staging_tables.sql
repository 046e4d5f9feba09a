SELECT 'enrollment_clean' AS table_name, count(*) AS row_count FROM clean_portal_signups
UNION ALL SELECT 'interval_clean', count(*) FROM clean_meter_reads
UNION ALL SELECT 'crm_customers', count(*) FROM crm_customers
UNION ALL SELECT 'crm_enrollments', count(*) FROM crm_enrollments
UNION ALL SELECT 'crm_programs', count(*) FROM crm_programs
UNION ALL SELECT 'crm_partners', count(*) FROM crm_partners
UNION ALL SELECT 'dr_events', count(*) FROM dr_events
