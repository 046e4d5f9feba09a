WITH marked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY event_id, utility_account_id, meter_id ORDER BY source_file) = 1 AS opens_meter
    FROM clean_meter_reads
    WHERE event_id IS NOT NULL
), totals AS (
    SELECT
        event_id,
        count(usage_kwh) AS total_rows,
        count(*) FILTER (data_quality_flag = 'A') AS actual_reads,
        count(*) FILTER (data_quality_flag = 'E') AS estimated_reads,
        coalesce(sum(intervals_expected) FILTER (opens_meter), 0)::BIGINT AS expected_intervals,
        coalesce(sum(intervals_expected - intervals_actual) FILTER (opens_meter), 0)::BIGINT AS missing_intervals,
        100 * missing_intervals / nullif(expected_intervals, 0) AS shortfall
    FROM marked
    GROUP BY event_id
)
SELECT
    * EXCLUDE (shortfall),
    round((100 * actual_reads / nullif(total_rows, 0))::DECIMAL(30, 9), 1)::DOUBLE AS pct_actual,
    round((100 * estimated_reads / nullif(total_rows, 0))::DECIMAL(30, 9), 1)::DOUBLE AS pct_estimated,
    round(shortfall::DECIMAL(30, 9), 1)::DOUBLE AS pct_missing,
    coalesce(shortfall > 5, false) AS needs_followup
FROM totals
