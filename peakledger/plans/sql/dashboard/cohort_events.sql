-- The events of the cohort's markets in which it was measured, or all of them if it never was.
WITH measured AS (
    SELECT event_id FROM meter_performance SEMI JOIN filter_cohort USING (utility_account_id)
)
SELECT * FROM dated_events
WHERE iso_market IN ('LAKEISO', 'RIDGEISO')
    AND (event_id IN (SELECT event_id FROM measured) OR NOT EXISTS (SELECT 1 FROM measured))
