SELECT
    partner_name,
    max(week_start_date) AS latest_week,
    list(devices_enrolled ORDER BY week_start_date DESC)[1] AS latest_enrolled,
    list(devices_enrolled ORDER BY week_start_date DESC)[2] AS previous_enrolled,
    if(latest_enrolled < previous_enrolled, 'declining', 'stable_or_growing') AS trend
FROM recent_weekly_enrollment
GROUP BY partner_name
