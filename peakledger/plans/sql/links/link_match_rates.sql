WITH counts AS (
    SELECT
        count(*) AS rows_in,
        count(customer_id) AS customer,
        count(*) FILTER (match_confidence = 'exact') AS customer_exact,
        count(*) FILTER (match_confidence = 'padded_zero_fix') AS customer_zero_fix,
        count(program_id) AS program,
        count(*) FILTER (NOT device_unmatched) AS device,
        count(events_participated) AS usage,
        count(grid_demand_at_dispatch) AS grid
    FROM signup_master
)
SELECT
    step,
    rows_in,
    matched_rows,
    rows_in - matched_rows AS unmatched_rows,
    coalesce(matched_rows / nullif(rows_in, 0), 0) AS match_rate
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_in)) INTO NAME step VALUE matched_rows)
