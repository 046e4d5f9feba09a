-- The six stages of the enrollment funnel.
SELECT * FROM (
    VALUES ('lead_captured', 1), ('utility_data_authorized', 2), ('market_registered', 3),
        ('active_enrolled', 4), ('event_participated', 5), ('retained_12mo', 6)
) AS stages(stage, stage_order)
