SELECT
    customer_id, enrollment_id, program_id, partner_id, enrolled_date, status, capacity_kw,
    program_name, program_type, capacity_rate_per_kw
FROM clean_crm_enrollments
LEFT JOIN crm_programs USING (program_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY enrolled_date DESC NULLS FIRST, enrollment_id DESC) = 1
