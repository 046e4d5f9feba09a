WITH counts(kind, metric, n) AS (
    SELECT 'rows', 'rows_in', count(*) FROM meter_reads
    UNION ALL SELECT 'rows', 'rows_out', count(*) FROM clean_meter_reads
    UNION ALL SELECT 'found', 'duplicate_rows', coalesce(sum(copies), 0)::BIGINT FROM surviving_reads WHERE copies > 1
    UNION ALL SELECT 'found', 'negative_reads', count(*) FROM clean_meter_reads WHERE is_error
    UNION ALL SELECT 'found', 'utc_missing', count(*) FROM surviving_reads WHERE utc_text IS NULL
    UNION ALL SELECT 'found', 'groups_with_gaps', count(*) FROM read_completeness WHERE intervals_missing > 0
    UNION ALL SELECT 'fixed', 'duplicates_removed', count(*) - (SELECT count(*) FROM clean_meter_reads) FROM meter_reads
    UNION ALL SELECT 'fixed', 'utc_filled', count(interval_start_utc) FROM surviving_reads WHERE utc_text IS NULL
    UNION ALL SELECT 'review', 'utc_still_missing', count(*) - count(interval_start_utc) FROM clean_meter_reads
    UNION ALL SELECT 'review', 'estimated_reads', count(*) FROM clean_meter_reads WHERE data_quality_flag = 'E'
)
SELECT 'reads' AS source, * FROM counts
