WITH totals AS (
    SELECT
        utility_account_id,
        meter_id,
        event_id,
        avg(reduction_kw::DECIMAL(30, 4))::DECIMAL(30, 11) AS mean_kw,
        max(reduction_kw) AS max_kw,
        sum(cbl_kwh::DECIMAL(30, 4)) AS expected,
        sum(actual_kwh::DECIMAL(30, 4)) AS used,
        sum(reduction_kwh::DECIMAL(30, 4)) AS saved
    FROM slot_reduction
    GROUP BY ALL
), dates AS (
    SELECT DISTINCT utility_account_id, meter_id, event_id, event_date FROM event_slots
)
SELECT
    utility_account_id,
    meter_id,
    event_id,
    event_date,
    round(mean_kw, 4)::DOUBLE AS avg_kw_reduced,
    max_kw AS max_kw_reduced,
    coalesce(mean_kw > 0.1, false) AS responded_flag,
    baseline_quality_score,
    insufficient_baseline_days,
    high_variance_baseline,
    estimated_reads_in_baseline,
    round(adjustment_factor::DECIMAL(30, 11), 4)::DOUBLE AS morning_adjustment_factor,
    round(expected, 3)::DOUBLE AS total_cbl_kwh,
    round(used, 3)::DOUBLE AS total_actual_kwh,
    round(saved, 3)::DOUBLE AS total_reduction_kwh
FROM totals
JOIN dates USING (utility_account_id, meter_id, event_id)
JOIN baseline_quality USING (utility_account_id, meter_id, event_id)
JOIN morning_adjustment USING (utility_account_id, meter_id, event_id)
