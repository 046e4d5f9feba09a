SELECT 'crm_funnel' AS report, row_number() OVER (ORDER BY stage_order) AS position, [stage] AS row_key
FROM crm_funnel
UNION ALL
SELECT
    'weekly_registrations',
    row_number() OVER (
        ORDER BY partner_name NULLS FIRST, utility_zone NULLS FIRST, iso_market NULLS FIRST,
            week_start_date NULLS FIRST, enroll_week NULLS FIRST
    ),
    [partner_name, utility_zone, iso_market, enroll_week]
FROM weekly_registrations
UNION ALL
SELECT 'event_delivery', row_number() OVER (ORDER BY event_date NULLS FIRST, event_id), [event_id::VARCHAR]
FROM event_delivery
UNION ALL
SELECT
    'read_quality_by_file',
    row_number() OVER (ORDER BY event_id NULLS FIRST, source_file NULLS FIRST),
    [event_id::VARCHAR, source_file]
FROM read_quality_by_file
UNION ALL
SELECT
    'settlement_reconciliation',
    row_number() OVER (ORDER BY event_id, customer_id, utility_account_id, enrollment_id),
    [event_id::VARCHAR, utility_account_id, enrollment_id::VARCHAR]
FROM settlement_reconciliation
UNION ALL
SELECT
    'partner_footprint',
    row_number() OVER (ORDER BY partner_name NULLS FIRST, area_type, area NULLS FIRST),
    [partner_name, area_type, area]
FROM partner_footprint
UNION ALL
SELECT
    'funnel_stage_counts',
    row_number() OVER (ORDER BY signups DESC, enrollment_funnel_stage NULLS FIRST),
    [enrollment_funnel_stage]
FROM funnel_stage_counts
UNION ALL
SELECT 'settlement_by_partner', row_number() OVER (ORDER BY total_incentive_usd DESC, segment), [segment]
FROM settlement_by_partner
