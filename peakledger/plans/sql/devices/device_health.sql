WITH enrolled AS (
    SELECT * FROM dated_signups
    WHERE device_serial IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_serial ORDER BY enrollment_date, partner_name) = 1
), shares AS (
    SELECT partner_name, arg_min(revenue_share_pct, partner_id) AS revenue_share_pct FROM crm_partners GROUP BY ALL
), connectivity AS (
    SELECT
        device_id,
        last(connectivity_status ORDER BY runtime_date, last_seen_timestamp, connectivity_status) AS connectivity_status
    FROM clean_device_telemetry
    WHERE connectivity_status IS NOT NULL
    GROUP BY device_id
)
SELECT
    device_serial,
    partner_name,
    (as_of - enrollment_date)::INT AS device_age_days,
    revenue_share_pct,
    device_last_seen AS last_seen,
    runtime_30day_avg,
    connectivity_status,
    CASE WHEN device_id IS NOT NULL THEN coalesce(device_last_seen >= as_of - INTERVAL 7 DAY, false) END
        AS online_last_7d
FROM enrolled
LEFT JOIN shares USING (partner_name)
LEFT JOIN device_rollup ON device_id = device_serial
LEFT JOIN connectivity USING (device_id)
