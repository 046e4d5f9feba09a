WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id, source_file, utility_account_id, meter_id) = 1 AS opens_meter
    FROM clean_meter_reads
    WHERE event_id IS NOT NULL
), files AS (
    SELECT
        event_id,
        source_file,
        count(*) AS total_interval_rows,
        count(*) FILTER (data_quality_flag = 'A') AS actual_reads,
        count(*) FILTER (data_quality_flag = 'E') AS estimated_reads,
        (sum(intervals_expected - intervals_actual) FILTER (opens_meter))::BIGINT AS total_missing_intervals,
        100 * total_missing_intervals / nullif(sum(intervals_expected) FILTER (opens_meter), 0) AS shortfall
    FROM marked
    GROUP BY event_id, source_file
)
SELECT
    * EXCLUDE (shortfall),
    round((100 * actual_reads / total_interval_rows)::DECIMAL(30, 9), 1)::DOUBLE AS pct_actual,
    round((100 * estimated_reads / total_interval_rows)::DECIMAL(30, 9), 1)::DOUBLE AS pct_estimated,
    round(shortfall::DECIMAL(30, 9), 1)::DOUBLE AS pct_missing,
    if(shortfall > 5, 1, 0) AS needs_manual_followup
FROM files
