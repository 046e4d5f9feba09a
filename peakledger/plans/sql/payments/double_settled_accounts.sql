SELECT
    event_id,
    utility_account_id,
    count(*) AS settlement_rows,
    count(DISTINCT customer_id) AS customers,
    fsum(revenue_usd) AS paid_usd,
    fsum(revenue_usd) - max(revenue_usd) AS excess_usd
FROM settlement_reconciliation
GROUP BY ALL
HAVING count(*) > 1
