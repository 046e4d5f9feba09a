SELECT event_id, event_day AS event_date, 'mw_called' AS metric, mw_called AS mw FROM dated_events
UNION ALL
SELECT event_id, event_day, 'mw_delivered', mw_delivered FROM dated_events
