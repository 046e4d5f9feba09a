SELECT
    e.event_id,
    e.event_day AS event_date,
    e.iso_market,
    d.demand_mwh AS grid_demand_at_event_mwh,
    d.is_peak,
    avg(d.demand_mwh) OVER (PARTITION BY e.iso_market) AS market_mean_demand_mwh
FROM dated_events e
LEFT JOIN peak_demand_days d ON d.iso_market = e.iso_market AND d.period = e.event_day
