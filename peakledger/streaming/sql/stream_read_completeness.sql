WITH slots AS (
    SELECT utility_account_id, meter_id, event_id, local_ts, min(received_at) AS earliest, max(received_at) AS latest
    FROM keyed_reads
    GROUP BY ALL
)
SELECT
    utility_account_id,
    meter_id,
    event_id,
    count(*) AS slots_received,
    greatest(24 - count(*), 0) AS slots_missing,
    min(earliest) AS first_received_at,
    max(latest) AS last_received_at,
    list(earliest ORDER BY earliest)[24] AS completed_at
FROM slots
GROUP BY ALL
