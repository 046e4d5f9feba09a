WITH weeks AS (
    SELECT
        partner_name, utility_zone, iso_market,
        strftime(enrollment_date, '%Y-W%W') AS enroll_week,
        date_trunc('week', enrollment_date)::DATE AS week_start_date,
        count(*) AS n
    FROM clean_portal_signups
    WHERE enrollment_date IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT *, lag(n) OVER (PARTITION BY partner_name, utility_zone, iso_market ORDER BY enroll_week) AS earlier
    FROM weeks
)
SELECT
    * RENAME (n AS devices_enrolled, earlier AS devices_enrolled_prior_week),
    n - coalesce(earlier, 0) AS wow_device_change,
    round((100 * (n - earlier) / earlier)::DECIMAL(30, 9), 1)::DOUBLE AS wow_growth_pct
FROM paired
