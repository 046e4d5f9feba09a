SELECT DISTINCT
    utility_account_id, event_id, source_file, intervals_expected, intervals_actual,
    intervals_expected - intervals_actual AS intervals_missing
FROM clean_meter_reads
WHERE intervals_actual IS NOT NULL
