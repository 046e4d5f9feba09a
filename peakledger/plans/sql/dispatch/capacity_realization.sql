WITH pledges AS (
    SELECT event_id, capacity_kw, ltrim(utility_account_number, '0') AS account
    FROM dated_events
    JOIN clean_crm_enrollments USING (program_id)
    LEFT JOIN crm_customers USING (customer_id)
    WHERE status = 'active' AND enrolled_date <= event_day
    QUALIFY row_number() OVER (PARTITION BY event_id, customer_id ORDER BY enrolled_date DESC, enrollment_id DESC) = 1
), meters AS (
    SELECT event_id, avg_kw_reduced, ltrim(utility_account_id, '0') AS account
    FROM meter_performance
    WHERE avg_kw_reduced IS NOT NULL
), amounts AS (
    SELECT event_id, 1 AS pledge, capacity_kw AS pledged FROM pledges
    UNION ALL BY NAME
    SELECT event_id, capacity_kw AS metered FROM pledges SEMI JOIN meters USING (event_id, account)
    UNION ALL BY NAME
    SELECT event_id, avg_kw_reduced AS delivered FROM meters SEMI JOIN pledges USING (event_id, account)
)
SELECT
    event_id,
    count(pledge) AS pledged_customers,
    coalesce(fsum(pledged), 0) AS pledged_kw,
    coalesce(fsum(metered), 0) AS metered_pledged_kw,
    coalesce(fsum(delivered), 0) AS delivered_kw,
    100 * delivered_kw / nullif(metered_pledged_kw, 0) AS realization_pct
FROM dr_events
LEFT JOIN amounts USING (event_id)
GROUP BY event_id
