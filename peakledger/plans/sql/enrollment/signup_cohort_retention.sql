WITH horizons AS (
    SELECT *, enrollment_date + to_months(months_after) AS anniversary
    FROM (SELECT *, unnest([3, 6, 12]) AS months_after FROM dated_signups)
)
SELECT
    partner_name,
    date_trunc('month', enrollment_date)::DATE AS cohort_month,
    months_after,
    count(*) AS due,
    count(*) FILTER (enrollment_status IS DISTINCT FROM 'opted_out' OR opt_out_day > anniversary) AS retained,
    100 * retained / due AS retention_pct
FROM horizons
WHERE partner_name IS NOT NULL AND anniversary <= as_of
GROUP BY 1, 2, 3
