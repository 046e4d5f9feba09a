SELECT
    enrollment_funnel_stage,
    count(*) AS signups,
    (SELECT count(*) FROM build_event_master e WHERE e.enrollment_funnel_stage = s.enrollment_funnel_stage)
        AS event_rows
FROM signup_master s
GROUP BY enrollment_funnel_stage
