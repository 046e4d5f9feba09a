SELECT
    (SELECT conversion_pct FROM portal_funnel WHERE stage = 'utility_data_authorized') AS authorization_pct,
    (SELECT stage FROM portal_funnel WHERE is_largest_dropoff) AS largest_dropoff_stage,
    (SELECT min(conversion_pct) FROM portal_funnel) AS dropoff_conversion_pct
