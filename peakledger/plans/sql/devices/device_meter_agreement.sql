WITH meters AS (
    SELECT utility_account_id AS account, event_id, bool_or(responded_flag) AS meter_yes, min(event_date) AS day
    FROM meter_performance
    GROUP BY ALL
), thermostats AS (
    SELECT link_account_id AS account, runtime_date AS day, bool_or(responded_to_event) AS device_yes
    FROM link_customers
    JOIN clean_device_telemetry ON device_id = device_serial
    GROUP BY ALL
)
SELECT
    event_id,
    count(*) AS accounts,
    count(*) FILTER (meter_yes AND device_yes) AS both_yes,
    count(*) FILTER (meter_yes AND NOT device_yes) AS meter_only,
    count(*) FILTER (NOT meter_yes AND device_yes) AS device_only,
    count(*) FILTER (NOT meter_yes AND NOT device_yes) AS both_no,
    count(*) FILTER (device_yes IS NULL) AS no_telemetry
FROM meters
LEFT JOIN thermostats USING (account, day)
GROUP BY event_id
