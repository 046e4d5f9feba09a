WITH days AS (
    SELECT utility_account_id, meter_id, day, sum(kwh) AS total
    FROM history_slots
    WHERE slot IN ('14:00', '14:15', '14:30', '14:45', '15:00', '15:15', '15:30', '15:45')
    GROUP BY ALL
    HAVING count(*) = 8
), earlier AS (
    SELECT
        *,
        list(total) OVER (
            PARTITION BY utility_account_id, meter_id ORDER BY day
            RANGE BETWEEN INTERVAL 45 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS totals
    FROM days
), tested AS (
    SELECT *, list_avg(list_reverse_sort(totals[-10:])[1:5]) - total AS miss FROM earlier WHERE len(totals) >= 10
)
SELECT
    utility_account_id,
    meter_id,
    count(*) AS days_tested,
    avg(total) AS mean_actual_kwh,
    avg(miss) AS bias_kwh,
    sqrt(avg(miss * miss)) AS rmse_kwh
FROM tested
GROUP BY ALL
