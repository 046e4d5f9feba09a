WITH texts AS (
    SELECT
        *,
        regexp_replace(enrolled_date, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS moment,
        regexp_replace(regexp_replace(capacity_kw, 'kw', '', 'gi'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS pledge
    FROM crm_enrollments
), shifted AS (
    SELECT
        *,
        coalesce(try_cast(moment[21:22] AS INT) * 60 + try_cast(moment[24:25] AS INT), 0)
            * if(moment[20] = '-', -1, 1) AS minutes_east
    FROM texts
)
SELECT
    enrollment_id,
    customer_id,
    program_id,
    partner_id,
    CASE WHEN regexp_full_match(moment, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
        THEN (try_cast(moment[1:19] AS TIMESTAMP) - to_minutes(minutes_east))::DATE
    END AS enrolled_date,
    status,
    CASE WHEN regexp_full_match(pledge, '[-+.\deE]+') AND isfinite(try_cast(pledge AS DOUBLE))
        THEN try_cast(pledge AS DOUBLE)
    END AS capacity_kw,
    notes
FROM shifted
