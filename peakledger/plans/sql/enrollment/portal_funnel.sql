WITH totals AS (
    SELECT [
        count(*),
        count(*) FILTER (regexp_matches(utility_account_id, '[^\s\pZ]')),
        count(enrollment_status),
        count(*) FILTER (enrollment_status = 'active'),
        count(*) FILTER (utility_account_id IN (SELECT utility_account_id FROM meter_performance WHERE responded_flag)),
        count(*) FILTER (enrollment_status = 'active' AND enrollment_date <= as_of - INTERVAL 12 MONTH)
    ] AS counts
    FROM dated_signups
), stages AS (
    SELECT
        stage,
        stage_order,
        counts[stage_order] AS customers,
        round((100 * customers / nullif(counts[stage_order - 1], 0))::DECIMAL(30, 9), 1)::DOUBLE AS conversion_pct
    FROM (SELECT *, (SELECT counts FROM totals) AS counts FROM funnel_stages)
)
SELECT
    *, conversion_pct IS NOT NULL AND row_number() OVER (ORDER BY conversion_pct, stage_order) = 1 AS is_largest_dropoff
FROM stages
