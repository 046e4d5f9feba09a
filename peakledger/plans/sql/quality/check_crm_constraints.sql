WITH null_counts AS (
    SELECT
        'crm_partners' AS table_name,
        count(*) - count(COLUMNS(['partner_id', 'partner_name', 'contract_start_date', 'revenue_share_pct']))
    FROM crm_partners
    UNION ALL BY NAME
    SELECT 'crm_customers' AS table_name, count(*) - count(COLUMNS(['customer_id', 'full_name', 'state', 'created_at']))
    FROM crm_customers
    UNION ALL BY NAME
    SELECT 'crm_programs' AS table_name, count(*) - count(COLUMNS(* EXCLUDE (capacity_rate_per_kw, season)))
    FROM crm_programs
    UNION ALL BY NAME
    SELECT 'crm_enrollments' AS table_name, count(*) - count(COLUMNS(* EXCLUDE (capacity_kw, notes)))
    FROM crm_enrollments
    UNION ALL BY NAME
    SELECT 'dr_events' AS table_name, count(*) - count(COLUMNS(* EXCLUDE (mw_delivered, temperature_f)))
    FROM dr_events
), key_values(table_name, column_name, id, n) AS (
    SELECT 'crm_partners', 'partner_id', partner_id::VARCHAR, count(*) FROM crm_partners GROUP BY ALL
    UNION ALL SELECT 'crm_customers', 'customer_id', customer_id, count(*) FROM crm_customers GROUP BY ALL
    UNION ALL SELECT 'crm_programs', 'program_id', program_id::VARCHAR, count(*) FROM crm_programs GROUP BY ALL
    UNION ALL SELECT 'crm_enrollments', 'enrollment_id', enrollment_id::VARCHAR, count(*)
        FROM crm_enrollments GROUP BY ALL
    UNION ALL SELECT 'dr_events', 'event_id', event_id::VARCHAR, count(*) FROM dr_events GROUP BY ALL
    UNION ALL VALUES ('crm_partners', 'partner_id', NULL, 0), ('crm_customers', 'customer_id', NULL, 0),
        ('crm_programs', 'program_id', NULL, 0), ('crm_enrollments', 'enrollment_id', NULL, 0),
        ('dr_events', 'event_id', NULL, 0)
)
SELECT table_name, column_name, 'not_null' AS rule_name, violations
FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE violations)
UNION ALL
SELECT table_name, column_name, 'primary_key', (sum(n) FILTER (id IS NULL OR n > 1))::BIGINT
FROM key_values GROUP BY ALL
UNION ALL
SELECT 'crm_enrollments', 'customer_id', 'foreign_key', count(customer_id)
FROM crm_enrollments ANTI JOIN crm_customers USING (customer_id)
UNION ALL
SELECT 'crm_enrollments', 'program_id', 'foreign_key', count(program_id)
FROM crm_enrollments ANTI JOIN crm_programs USING (program_id)
UNION ALL
SELECT 'crm_enrollments', 'partner_id', 'foreign_key', count(partner_id)
FROM crm_enrollments ANTI JOIN crm_partners USING (partner_id)
UNION ALL
SELECT 'dr_events', 'program_id', 'foreign_key', count(program_id)
FROM dr_events ANTI JOIN crm_programs USING (program_id)
UNION ALL
SELECT 'crm_programs', 'program_type', 'allowed_values', count(*)
FROM crm_programs WHERE program_type NOT IN ('capacity_dr', 'economic_dr', 'emergency_event')
