WITH timed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(utc_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(utc_text, '%Y-%m-%d %H:%M:%S')
        END AS utc,
        unnest(['America/New_York', 'America/Chicago', 'America/Denver', 'America/Los_Angeles']) AS candidate,
        unnest([1, 2, 3, 4]) AS preference
    FROM normal_reads
    WHERE utility_account_id IS NOT NULL AND meter_id IS NOT NULL
), votes AS (
    SELECT
        utility_account_id,
        meter_id,
        candidate,
        preference,
        count(utc - local_ts) AS timed_rows,
        count(*) FILTER (timezone(candidate, timezone('UTC', utc)) = local_ts) AS agreeing_rows,
        count(*) - count(utc_text) AS rows_without_utc
    FROM timed
    GROUP BY ALL
)
SELECT
    utility_account_id, meter_id, CASE WHEN agreeing_rows > 0 THEN candidate END AS time_zone,
    timed_rows, agreeing_rows, rows_without_utc
FROM votes
QUALIFY row_number() OVER (PARTITION BY utility_account_id, meter_id ORDER BY agreeing_rows DESC, preference) = 1
