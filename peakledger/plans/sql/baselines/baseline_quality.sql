SELECT
    utility_account_id,
    meter_id,
    event_id,
    count(lookback_date) AS day_count,
    day_count < 5 AS insufficient_baseline_days,
    coalesce(round(stddev_samp(event_kwh) / nullif(avg(event_kwh), 0), 12) > 0.3, false) AS high_variance_baseline,
    coalesce(bool_or(has_estimated), false) AS estimated_reads_in_baseline,
    100 - 35 * insufficient_baseline_days::INT - 30 * high_variance_baseline::INT
        - 20 * estimated_reads_in_baseline::INT AS baseline_quality_score
FROM (SELECT DISTINCT utility_account_id, meter_id, event_id FROM event_slots)
LEFT JOIN lookback_days USING (utility_account_id, meter_id, event_id)
GROUP BY utility_account_id, meter_id, event_id
