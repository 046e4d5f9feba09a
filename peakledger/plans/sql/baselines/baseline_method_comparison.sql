WITH accounts AS (
    SELECT event_id, utility_account_id, kw_reduced AS by_morning, avg(avg_kw_reduced) AS by_history
    FROM event_usage
    JOIN meter_performance USING (utility_account_id, event_id)
    GROUP BY ALL
)
SELECT
    event_id,
    count(*) AS accounts,
    avg(by_morning) AS mean_simple_kw,
    avg(by_history) AS mean_cbl_kw,
    avg(abs(by_morning - by_history)) AS mean_abs_gap_kw,
    count(*) FILTER ((round(by_morning, 6) > 0.1) <> (round(by_history, 6) > 0.1)) AS verdict_conflicts
FROM accounts
WHERE by_morning IS NOT NULL AND by_history IS NOT NULL
GROUP BY event_id
