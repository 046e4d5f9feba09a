SELECT
    partner_id,
    date_trunc('month', event_day)::DATE AS event_month,
    partner_name,
    count(*) AS settlement_rows,
    count(DISTINCT s.customer_id) AS customers,
    coalesce(fsum(s.revenue_usd), 0) AS revenue_usd,
    round(coalesce(sum(s.revenue_usd::DECIMAL(18, 2)), 0) * revenue_share_pct::DECIMAL(12, 9), 2)::DOUBLE
        AS partner_share_usd
FROM settlement_reconciliation s
JOIN crm_enrollments USING (enrollment_id)
JOIN dated_events USING (event_id)
LEFT JOIN crm_partners USING (partner_id)
GROUP BY partner_id, event_month, partner_name, revenue_share_pct
