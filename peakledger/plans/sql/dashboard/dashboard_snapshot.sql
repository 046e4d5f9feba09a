WITH signups AS (
    SELECT c.*, opt_out_day, max(enrollment_date) OVER () AS today
    FROM filter_cohort c
    LEFT JOIN (SELECT DISTINCT opt_out_date, opt_out_day FROM dated_signups) USING (opt_out_date)
), incentives AS (
    SELECT * FROM meter_incentives
    SEMI JOIN signups USING (utility_account_id)
    SEMI JOIN cohort_events USING (event_id)
), funnel AS (
    SELECT [
        count(*),
        count(*) FILTER (regexp_matches(utility_account_id, '[^\s\pZ]')),
        count(enrollment_status),
        count(*) FILTER (enrollment_status = 'active'),
        count(*) FILTER (utility_account_id IN (SELECT utility_account_id FROM incentives WHERE responded_flag)),
        count(*) FILTER (enrollment_status = 'active' AND enrollment_date <= today - INTERVAL 12 MONTH)
    ] AS counts
    FROM signups
), conversions AS (
    SELECT *, round((100 * counts[stage_order] / nullif(counts[stage_order - 1], 0))::DECIMAL(30, 9), 1) AS pct
    FROM (SELECT *, (SELECT counts FROM funnel) AS counts FROM funnel_stages)
), fleets AS (
    SELECT partner_name FROM signups
    WHERE device_serial IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_serial ORDER BY enrollment_date, partner_name) = 1
), weeks AS (
    SELECT partner_name, date_trunc('week', enrollment_date) AS week, count(*) AS n
    FROM signups SEMI JOIN fleets USING (partner_name)
    WHERE week >= today - INTERVAL 6 MONTH
    GROUP BY ALL
), declining AS (
    SELECT partner_name FROM weeks GROUP BY ALL HAVING list(n ORDER BY week DESC)[1] < list(n ORDER BY week DESC)[2]
), peaks AS (
    SELECT iso_market, period AS event_day
    FROM ingest_grid_demand
    QUALIFY demand_mwh >= quantile_cont(demand_mwh, 0.9) OVER (PARTITION BY iso_market)
), meters AS (
    SELECT * FROM clean_meter_reads SEMI JOIN signups USING (utility_account_id)
    QUALIFY row_number() OVER (PARTITION BY event_id, utility_account_id, meter_id ORDER BY source_file) = 1
), incomplete AS (
    SELECT event_id FROM meters
    GROUP BY event_id
    HAVING 100 * sum(intervals_expected - intervals_actual) / nullif(sum(intervals_expected), 0) > 5
), first_partners AS (
    SELECT utility_account_id, first(partner_name ORDER BY enrollment_date, device_serial, partner_name) AS partner
    FROM signups
    GROUP BY ALL
), owed AS (
    SELECT round(fsum(incentive_usd)::DECIMAL(30, 8), 2) AS usd
    FROM incentives
    JOIN first_partners USING (utility_account_id)
    GROUP BY partner
)
SELECT
    max(today) AS as_of,
    count(*) AS total_enrolled,
    count(*) FILTER (enrollment_status = 'active') AS active_today,
    count(*) FILTER (opt_out_day >= date_trunc('month', today)) AS churned_this_month,
    count(*) FILTER (enrollment_date >= date_trunc('week', today)) AS new_this_week,
    (SELECT first(stage ORDER BY pct, stage_order) FROM conversions WHERE pct IS NOT NULL) AS largest_dropoff_stage,
    (SELECT count(*) FROM declining) AS declining_partners,
    (SELECT count(*) FROM cohort_events) AS total_events,
    (SELECT count(*) FROM cohort_events SEMI JOIN peaks USING (iso_market, event_day)) AS peak_events,
    (SELECT count(*) FROM incomplete) AS followup_events,
    (SELECT coalesce(sum(usd), 0)::DOUBLE FROM owed) AS total_settlement_usd,
    (SELECT count(*) FROM incentives WHERE negative_reduction) AS negative_cases
FROM signups
