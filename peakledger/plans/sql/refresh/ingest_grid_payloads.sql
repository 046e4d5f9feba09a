WITH elements AS (
    SELECT *, unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.response.data[*]')) AS element
    FROM grid_payloads
), texts AS (
    SELECT *, element ->> 'period' AS day, try_cast(element ->> 'value' AS DOUBLE) AS amount FROM elements
)
SELECT
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_cast(day AS DATE) END AS period,
    iso_market,
    iso_market AS region,
    CASE WHEN isfinite(amount) THEN amount END AS demand_mwh,
    NULL::DOUBLE AS avg_temperature_f,
    response_id,
    fetched_at
FROM texts
