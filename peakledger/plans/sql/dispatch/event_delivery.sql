WITH members AS (
    SELECT
        event_id,
        count(DISTINCT customer_id) FILTER (enrolled_date <= event_day) AS joined,
        count(DISTINCT customer_id) FILTER (enrolled_date <= event_day AND status = 'active') AS active
    FROM dated_events
    JOIN clean_crm_enrollments USING (program_id)
    GROUP BY event_id
)
SELECT
    event_id, event_date, e.iso_market, event_type, program_name, mw_called, mw_delivered,
    round((100 * mw_delivered / nullif(mw_called, 0))::DECIMAL(30, 9), 1)::DOUBLE AS performance_pct,
    joined AS enrolled_customers,
    active AS responded_customers,
    round((100 * active / nullif(joined, 0))::DECIMAL(30, 9), 1)::DOUBLE AS customer_response_pct,
    temperature_f
FROM dr_events e
JOIN crm_programs USING (program_id)
JOIN members USING (event_id)
