WITH starts AS (
    SELECT
        event_id, iso_market, event_date,
        try_strptime(event_date || ' ' || event_start_time, '%Y-%m-%d %H:%M') AS event_start
    FROM dated_events
    WHERE event_day IS NOT NULL AND regexp_full_match(event_start_time, '\d\d:\d\d') AND event_start IS NOT NULL
), calls AS (
    SELECT DISTINCT utility_account_id, meter_id, event_id, iso_market, event_date
    FROM meter_reads
    JOIN dr_events USING (event_id)
    WHERE utility_account_id IS NOT NULL AND meter_id IS NOT NULL
), quarter_hours AS (
    SELECT
        utility_account_id, meter_id, event_id, iso_market, event_date, step,
        floor(avg(usage_kwh) * 1e6 + 0.5000001)::BIGINT AS millionths
    FROM (SELECT *, unnest(range(-8, 8)) AS step FROM starts)
    JOIN meter_history ON interval_start_local = event_start + to_minutes(15 * step)
    WHERE isfinite(usage_kwh) AND usage_kwh >= 0
    GROUP BY ALL
), loads AS (
    SELECT
        utility_account_id, meter_id, event_id, iso_market, event_date,
        sum(millionths) FILTER (step < 0) AS pre, sum(millionths) FILTER (step >= 0) AS during
    FROM quarter_hours
    GROUP BY ALL
    HAVING count(*) = 16
), called AS (
    SELECT * FROM loads SEMI JOIN calls USING (utility_account_id, meter_id, event_id)
), candidates AS (
    SELECT * FROM loads
    SEMI JOIN calls AS in_market USING (utility_account_id, meter_id, iso_market)
    ANTI JOIN calls AS on_date USING (utility_account_id, meter_id, event_date)
)
SELECT
    own.event_id,
    own.utility_account_id,
    own.meter_id,
    own.pre / 1e6 AS pre_kwh,
    own.during / 1e6 AS event_kwh,
    other.utility_account_id AS control_account_id,
    other.meter_id AS control_meter_id,
    other.pre / 1e6 AS control_pre_kwh,
    other.during / 1e6 AS control_event_kwh,
    (other.during - other.pre - (own.during - own.pre)) / 2e6 AS reduction_kw
FROM called AS own
LEFT JOIN candidates AS other ON own.event_id = other.event_id
QUALIFY row_number() OVER (
    PARTITION BY own.event_id, own.utility_account_id, own.meter_id
    ORDER BY abs(other.pre - own.pre), other.utility_account_id, other.meter_id
) = 1
