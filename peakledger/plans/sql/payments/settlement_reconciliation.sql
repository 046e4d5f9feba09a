WITH sides AS (
    SELECT
        utility_account_id,
        event_id,
        sum(usage_kwh::DECIMAL(24, 9)) FILTER (is_event_window = 0) AS kwh_before,
        sum(usage_kwh::DECIMAL(24, 9)) FILTER (is_event_window = 1) AS kwh_during,
        count(*) FILTER (is_event_window = 0) AS rows_before,
        count(*) FILTER (is_event_window = 1) AS rows_during,
        4 * (kwh_before * rows_during - kwh_during * rows_before) / (rows_before * rows_during) AS shed
    FROM clean_meter_reads
    WHERE NOT is_error
    GROUP BY utility_account_id, event_id
    HAVING rows_before > 0 AND rows_during > 0
)
SELECT
    event_id, event_date, customer_id, enrollment_id, full_name, utility_account_id, c.utility_name, program_name,
    round(kwh_before, 3)::DOUBLE AS baseline_kwh,
    round(kwh_during, 3)::DOUBLE AS event_kwh,
    round((4 * kwh_before / rows_before)::DECIMAL(30, 11), 3)::DOUBLE AS baseline_kw,
    round((4 * kwh_during / rows_during)::DECIMAL(30, 11), 3)::DOUBLE AS event_kw,
    round(shed::DECIMAL(30, 11), 3)::DOUBLE AS reduction_kw,
    round((shed * capacity_rate_per_kw)::DECIMAL(30, 11), 2)::DOUBLE AS revenue_usd,
    if(shed < 0, 1, 0) AS negative_reduction_flag
FROM sides
JOIN dr_events USING (event_id)
JOIN crm_programs USING (program_id)
JOIN crm_customers c ON ltrim(utility_account_number, '0') = ltrim(utility_account_id, '0')
JOIN crm_enrollments USING (customer_id, program_id)
