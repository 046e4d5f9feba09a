SELECT * FROM audit_portal
UNION ALL SELECT * FROM audit_crm
UNION ALL SELECT * FROM audit_devices
UNION ALL SELECT * FROM audit_reads
UNION ALL SELECT 'grid', 'rows', unnest(['rows_in', 'rows_out']), count(*) FROM grid_demand
