WITH participants AS (
    SELECT DISTINCT customer_id, true AS participated
    FROM clean_crm_enrollments
    JOIN dated_events USING (program_id)
    WHERE status = 'active' AND enrolled_date <= event_day
), totals AS (
    SELECT [
        count(*),
        count(*) FILTER (regexp_matches(utility_account_number, '[^ ]')),
        count(enrollment_id),
        count(*) FILTER (status = 'active'),
        count(participated),
        count(*) FILTER (status = 'active' AND DATE '2025-03-01' - enrolled_date >= 365)
    ] AS counts
    FROM crm_customers
    LEFT JOIN clean_crm_enrollments USING (customer_id)
    LEFT JOIN participants USING (customer_id)
)
SELECT
    stage,
    stage_order,
    counts[stage_order] AS customer_count,
    round((100 * customer_count / nullif(counts[1], 0))::DECIMAL(30, 9), 1)::DOUBLE AS pct_of_leads
FROM (SELECT *, (SELECT counts FROM totals) AS counts FROM funnel_stages)
