WITH wanted AS (
    SELECT *, count(*) FILTER (phase = 'event') OVER (PARTITION BY utility_account_id, meter_id, event_id) AS needed
    FROM event_slots
), latest AS (
    SELECT
        utility_account_id,
        meter_id,
        event_id,
        day AS lookback_date,
        sum(kwh) FILTER (phase = 'event') AS event_kwh,
        coalesce(bool_or(estimated), false) AS has_estimated
    FROM wanted
    JOIN history_slots USING (utility_account_id, meter_id, slot)
    WHERE event_date - day BETWEEN 1 AND 45
    GROUP BY utility_account_id, meter_id, event_id, day, needed
    HAVING count(*) FILTER (phase = 'event') = needed
    QUALIFY row_number() OVER (PARTITION BY utility_account_id, meter_id, event_id ORDER BY day DESC) <= 10
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY utility_account_id, meter_id, event_id
        ORDER BY round(event_kwh::DECIMAL(30, 11), 6) DESC, lookback_date DESC
    ) <= 5 AS selected
FROM latest
