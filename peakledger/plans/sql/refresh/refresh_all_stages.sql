SELECT 'ingest_grid_demand' AS dataset, 'clean' AS stage, count(*) AS row_count FROM ingest_grid_demand
UNION ALL SELECT 'clean_portal_signups', 'clean', count(*) FROM clean_portal_signups
UNION ALL SELECT 'clean_crm_customers', 'clean', count(*) FROM clean_crm_customers
UNION ALL SELECT 'clean_crm_enrollments', 'clean', count(*) FROM clean_crm_enrollments
UNION ALL SELECT 'clean_device_telemetry', 'clean', count(*) FROM clean_device_telemetry
UNION ALL SELECT 'clean_meter_reads', 'clean', count(*) FROM clean_meter_reads
UNION ALL SELECT 'crm_partners', 'clean', count(*) FROM crm_partners
UNION ALL SELECT 'crm_programs', 'clean', count(*) FROM crm_programs
UNION ALL SELECT 'dr_events', 'clean', count(*) FROM dr_events
UNION ALL SELECT 'build_event_master', 'link', count(*) FROM build_event_master
UNION ALL SELECT 'cbl_performance', 'baseline', count(*) FROM cbl_performance
