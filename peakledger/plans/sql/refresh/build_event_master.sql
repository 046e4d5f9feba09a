WITH metered AS (
    SELECT utility_account_id AS link_account_id, event_id, count(*) AS interval_rows
    FROM clean_meter_reads
    WHERE event_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, event_id, interval_rows
FROM signup_master m
JOIN metered USING (link_account_id)
WHERE customer_id IS NOT NULL
-- Inside a struct, null sorts above every value.
QUALIFY row_number() OVER (PARTITION BY customer_id, event_id ORDER BY (signup_date, device_serial, m) DESC) = 1
