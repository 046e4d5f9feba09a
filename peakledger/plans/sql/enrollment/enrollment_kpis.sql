SELECT
    max(enrollment_date) AS as_of,
    count(*) AS total_enrolled,
    count(*) FILTER (enrollment_status = 'active') AS active_today,
    count(*) FILTER (opt_out_day >= date_trunc('month', s.as_of)) AS churned_this_month,
    count(*) FILTER (enrollment_date >= date_trunc('week', s.as_of)) AS new_this_week
FROM dated_signups s
