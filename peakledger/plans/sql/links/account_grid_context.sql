WITH accounts AS (
    SELECT link_account_id, count(*) AS signups FROM link_customers WHERE link_account_id IS NOT NULL GROUP BY ALL
)
SELECT
    link_account_id,
    signups,
    avg(grid_demand_at_event_mwh) AS grid_demand_at_dispatch,
    count(*) FILTER (is_peak) AS peak_events,
    signups * count(*) FILTER (is_peak) AS peak_dispatch_events
FROM accounts
LEFT JOIN event_usage ON utility_account_id = link_account_id
LEFT JOIN event_grid_context USING (event_id)
GROUP BY link_account_id, signups
