WITH eligible AS (
    SELECT event_id, customer_id, min(enrolled_date) AS eligible_since
    FROM dated_events
    JOIN clean_crm_enrollments USING (program_id)
    WHERE status = 'active' AND enrolled_date <= event_day
    GROUP BY ALL
)
SELECT
    e.*,
    EXISTS (
        SELECT 1 FROM meter_reads r
        WHERE r.event_id = e.event_id AND ltrim(r.utility_account_id, '0') = ltrim(c.utility_account_number, '0')
    ) AS has_reads
FROM eligible e
LEFT JOIN crm_customers c USING (customer_id)
