SELECT
    event_id,
    min(m.event_date) AS event_date,
    count(DISTINCT utility_account_id) AS customers_in_event,
    count(*) FILTER (responded_flag) AS responders,
    100 * responders / customers_in_event AS participation_rate_pct,
    avg(m.avg_kw_reduced) AS avg_kw_reduced,
    avg(100 * m.total_reduction_kwh / total_cbl_kwh) FILTER (total_cbl_kwh > 0) AS avg_performance_pct,
    count(*) FILTER (insufficient_baseline_days OR high_variance_baseline OR estimated_reads_in_baseline)
        AS customers_with_bad_baseline,
    coalesce(fsum(m.total_reduction_kwh), 0) AS total_reduction_kwh,
    coalesce(fsum(m.total_reduction_kwh), 0) / 2 AS total_kw_delivered,
    total_kw_delivered / 1000 AS total_mw_delivered,
    mw_called,
    mw_delivered AS mw_delivered_iso
FROM meter_performance m
LEFT JOIN dr_events USING (event_id)
GROUP BY event_id, mw_called, mw_delivered
