WITH offenders AS (
    SELECT 'enrollment_date_type' AS check_name, (typeof(min(enrollment_date)) <> 'DATE')::INT AS n
    FROM clean_portal_signups
    UNION ALL
    SELECT 'status_allowed', count(*) FROM clean_portal_signups
    WHERE enrollment_status NOT IN ('active', 'inactive', 'opted_out')
    UNION ALL
    SELECT 'serials_use_dashes', count(*) FROM clean_portal_signups WHERE contains(device_serial, '_')
    UNION ALL
    SELECT 'usage_present', count(*) FROM clean_meter_reads WHERE NOT is_error AND usage_kwh IS NULL
    UNION ALL
    SELECT 'master_unique', count(*)
    FROM (SELECT 1 FROM build_event_master QUALIFY count(*) OVER (PARTITION BY customer_id, event_id) > 1)
)
SELECT check_name, n::DOUBLE AS observed, n = 0 AS passed FROM offenders
UNION ALL
SELECT 'baseline_present', count(*) - count(total_cbl_kwh), count(*) > 0 AND count(*) = count(total_cbl_kwh)
FROM cbl_performance WHERE NOT insufficient_baseline_days
UNION ALL
SELECT 'account_match_rate', avg((customer_id IS NOT NULL)::INT) AS rate, coalesce(rate > 0.85, false)
FROM link_customers
UNION ALL
SELECT 'events_covered', count(*), count(*) = (SELECT count(*) FROM dr_events)
FROM dr_events WHERE event_id IN (SELECT event_id FROM cbl_performance)
