SELECT 'signups' AS dataset, count(*) AS row_count FROM filter_cohort
UNION ALL
SELECT 'master', count(*) FROM build_event_master
WHERE iso_market IN ('LAKEISO', 'RIDGEISO')
    AND partner_name IN ('Quillheat', 'Ombrel Home', 'vurnelo')
    AND coalesce(enrolled_date BETWEEN DATE '2023-01-01' AND DATE '2024-11-24', true)
UNION ALL
SELECT 'reads', count(*) FROM clean_meter_reads SEMI JOIN filter_cohort USING (utility_account_id)
UNION ALL
SELECT 'telemetry', count(*) FROM clean_device_telemetry SEMI JOIN filter_cohort ON device_serial = device_id
UNION ALL
SELECT 'grid', count(*) FROM ingest_grid_demand WHERE iso_market IN ('LAKEISO', 'RIDGEISO')
UNION ALL
SELECT 'events', count(*) FROM cohort_events
UNION ALL
SELECT 'performance', count(*) FROM cbl_performance
SEMI JOIN filter_cohort USING (utility_account_id)
SEMI JOIN cohort_events USING (event_id)
