WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY utility_account_id, meter_id, event_id, local_ts ORDER BY received_at, source_file
        ) AS slot_rank,
        row_number() OVER (
            PARTITION BY utility_account_id, meter_id, event_id, local_ts, usage_kwh ORDER BY received_at, source_file
        ) AS value_rank
    FROM keyed_reads
)
SELECT
    source_file,
    received_at,
    (received_at::DATE - max(local_ts)::DATE)::INT AS days_late,
    count(*) AS usable_rows,
    count(*) FILTER (slot_rank = 1) AS first_reads,
    count(*) FILTER (value_rank = 1) - first_reads AS corrections,
    count(*) FILTER (value_rank > 1) AS repeats
FROM ranked
GROUP BY source_file, received_at
