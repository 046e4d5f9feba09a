-- One row per read. A missing UTC time is filled if exactly one of Eastern time's two offsets fits.
WITH survivors AS (
    SELECT *, count(*) OVER same_read AS copies
    FROM normal_reads
    WINDOW same_read AS (PARTITION BY utility_account_id, interval_start_local, usage_kwh)
    QUALIFY row_number() OVER (
        same_read ORDER BY source_file, meter_id, event_id, is_event_window, data_quality_flag, utc_text
    ) = 1
), offsets AS (
    SELECT
        *,
        timezone('America/New_York', timezone('UTC', local_ts + INTERVAL 4 HOUR)) = local_ts AS fits_summer,
        timezone('America/New_York', timezone('UTC', local_ts + INTERVAL 5 HOUR)) = local_ts AS fits_winter
    FROM survivors
)
SELECT
    * EXCLUDE (fits_summer, fits_winter),
    CASE
        WHEN regexp_full_match(utc_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(utc_text, '%Y-%m-%d %H:%M:%S')
        WHEN utc_text IS NULL AND fits_summer <> fits_winter THEN local_ts + to_hours(if(fits_summer, 4, 5))
    END AS interval_start_utc
FROM offsets
