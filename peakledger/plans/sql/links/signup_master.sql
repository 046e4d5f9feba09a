SELECT
    s.customer_id,
    s.device_serial,
    s.enrollment_date AS signup_date,
    s.partner_name,
    s.utility_zone,
    s.iso_market,
    e.program_name,
    coalesce(e.status, s.enrollment_status) AS enrollment_status,
    e.enrolled_date,
    s.thermostat_model,
    e.capacity_kw,
    u.events_participated,
    u.avg_kw_reduced_per_event,
    CASE WHEN d.device_last_seen IS NULL
        THEN if(s.match_confidence = 'unmatched', 'portal_only', 'enrolled_no_device')
        ELSE if(u.events_participated > 0, 'active_participant', 'device_linked')
    END AS enrollment_funnel_stage,
    d.device_last_seen,
    d.runtime_30day_avg,
    coalesce(g.grid_demand_at_dispatch, m.market_mean_demand_mwh) AS grid_demand_at_dispatch,
    s.match_confidence,
    d.device_last_seen IS NULL AS device_unmatched,
    s.utility_account_id,
    s.link_account_id,
    s.customer_email,
    e.program_id,
    e.program_type,
    g.peak_dispatch_events
FROM link_customers s
LEFT JOIN latest_enrollment e ON e.customer_id = s.customer_id
LEFT JOIN device_rollup d ON d.device_id = s.device_serial
LEFT JOIN account_usage u ON u.utility_account_id = s.link_account_id
LEFT JOIN account_grid_context g ON g.link_account_id = s.link_account_id
LEFT JOIN (SELECT DISTINCT iso_market, market_mean_demand_mwh FROM event_grid_context) m ON m.iso_market = s.iso_market
