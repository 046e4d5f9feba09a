SELECT
    m.*,
    e.total_mw_delivered,
    e.participation_rate_pct,
    e.avg_performance_pct,
    e.customers_with_bad_baseline,
    e.mw_called,
    e.mw_delivered_iso
FROM meter_performance m
JOIN event_performance e USING (event_id)
