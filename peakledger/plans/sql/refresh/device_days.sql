-- One row per document and history entry, or per document without any.
WITH entries AS (
    SELECT
        * EXCLUDE (history),
        len(history) = 0 AS runtime_history_empty,
        unnest(range(greatest(len(history), 1))) AS entry_place,
        unnest(history) AS entry
    FROM device_documents
)
SELECT
    * EXCLUDE (entry),
    CASE WHEN regexp_full_match(entry ->> 'date', '\d{4}-\d\d-\d\d') THEN try_cast(entry ->> 'date' AS DATE) END
        AS runtime_date,
    try_cast(entry ->> 'runtime_minutes' AS INT) AS runtime_minutes,
    try_cast(entry ->> 'setpoint_delta_f' AS DOUBLE) AS setpoint_delta_f,
    entry ->> 'mode' AS mode,
    try_cast(entry ->> 'responded_to_event' AS BOOLEAN) AS responded_to_event
FROM entries
