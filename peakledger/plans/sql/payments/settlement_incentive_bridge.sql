WITH settled AS (
    SELECT utility_account_id, event_id, fsum(coalesce(revenue_usd, 0)) AS paid, min(coalesce(revenue_usd, 0)) AS once
    FROM settlement_reconciliation
    GROUP BY utility_account_id, event_id
), estimated AS (
    SELECT
        utility_account_id,
        event_id,
        fsum(coalesce(incentive_usd, 0)) AS owed,
        fsum(coalesce(capacity_rate_per_kw * reduction_kw, 0)) AS at_baseline,
        fsum(coalesce(capacity_rate_per_kw * greatest(reduction_kw, 0), 0)) AS at_floor
    FROM meter_incentives
    LEFT JOIN dr_events USING (event_id)
    LEFT JOIN crm_programs USING (program_id)
    GROUP BY utility_account_id, event_id
)
SELECT
    event_id,
    coalesce(fsum(paid), 0) AS settlement_usd,
    coalesce(fsum(coalesce(owed, 0) - coalesce(paid, 0)) FILTER (paid IS NULL OR owed IS NULL), 0) AS coverage_usd,
    coalesce(fsum(once - paid) FILTER (owed IS NOT NULL), 0) AS repeats_usd,
    coalesce(fsum(at_baseline - once), 0) AS baseline_usd,
    coalesce(fsum(at_floor - at_baseline) FILTER (paid IS NOT NULL), 0) AS floor_usd,
    coalesce(fsum(owed - at_floor) FILTER (paid IS NOT NULL), 0) AS rate_usd,
    coalesce(fsum(owed), 0) AS incentive_usd
FROM settled
FULL JOIN estimated USING (utility_account_id, event_id)
GROUP BY event_id
