WITH early_reads AS (
    SELECT * FROM normal_reads
    WHERE received_at < TIMESTAMP '2024-08-25 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY utility_account_id, interval_start_local, usage_kwh
        ORDER BY source_file, meter_id, event_id, is_event_window
    ) = 1
), reductions AS (
    SELECT
        utility_account_id,
        event_id,
        count(*) FILTER (is_event_window = 0) AS rows_before,
        count(*) FILTER (is_event_window = 1) AS rows_during,
        4 * (fsum(usage_kwh) FILTER (is_event_window = 0) / rows_before
            - fsum(usage_kwh) FILTER (is_event_window = 1) / rows_during) AS shed
    FROM early_reads
    WHERE coalesce(usage_kwh >= 0, true)
    GROUP BY utility_account_id, event_id
    HAVING rows_before > 0 AND rows_during > 0
), issued AS (
    SELECT
        event_id, utility_account_id, enrollment_id, customer_id, true AS was_issued,
        round((shed * capacity_rate_per_kw)::DECIMAL(30, 10), 2)::DOUBLE AS previous_revenue_usd
    FROM reductions
    JOIN dr_events USING (event_id)
    JOIN crm_programs USING (program_id)
    JOIN crm_customers ON ltrim(utility_account_number, '0') = ltrim(utility_account_id, '0')
    JOIN crm_enrollments USING (customer_id, program_id)
)
SELECT
    event_id, utility_account_id, enrollment_id, customer_id,
    CASE WHEN was_issued IS NULL THEN 'added' WHEN event_date IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    previous_revenue_usd,
    revenue_usd,
    round(coalesce(revenue_usd, 0) - coalesce(previous_revenue_usd, 0), 2) AS adjustment_usd
FROM issued
FULL JOIN settlement_reconciliation USING (event_id, utility_account_id, enrollment_id, customer_id)
WHERE change_type <> 'changed' OR previous_revenue_usd IS DISTINCT FROM revenue_usd
