SELECT
    event_id,
    event_day AS event_date,
    e.mw_called,
    mw_delivered,
    round((100 * mw_delivered / nullif(e.mw_called, 0))::DECIMAL(30, 9), 1)::DOUBLE AS performance_pct,
    CASE WHEN performance_pct >= 85 THEN 'green' WHEN performance_pct >= 70 THEN 'yellow' ELSE 'red' END
        AS performance_status,
    participation_rate_pct,
    avg_performance_pct,
    total_mw_delivered
FROM dated_events e
LEFT JOIN event_performance USING (event_id)
