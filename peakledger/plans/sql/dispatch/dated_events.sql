-- Events with their date parsed.
SELECT *, CASE WHEN regexp_full_match(event_date, '\d{4}-\d\d-\d\d') THEN try_cast(event_date AS DATE) END AS event_day
FROM dr_events
