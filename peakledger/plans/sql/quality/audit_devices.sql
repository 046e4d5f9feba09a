WITH readable AS (
    SELECT * FROM (SELECT CASE WHEN json_valid(body) THEN body END AS answer FROM device_payloads)
    WHERE json_type(answer, '$.devices') = 'ARRAY'
), counts(kind, metric, n) AS (
    SELECT 'rows', 'rows_in', coalesce(sum(try_cast(answer ->> 'requested' AS BIGINT)), 0)::BIGINT FROM readable
    UNION ALL SELECT 'rows', 'rows_out', count(*) FROM clean_device_telemetry
    UNION ALL SELECT 'found', 'unreadable_responses', count(*) - (SELECT count(*) FROM readable) FROM device_payloads
    UNION ALL SELECT 'found', 'devices_returned', count(*) FROM device_documents
    UNION ALL SELECT 'found', 'empty_histories', count(*) FROM device_documents WHERE len(history) = 0
    UNION ALL SELECT 'fixed', 'times_converted', count(last_seen_timestamp) FROM device_documents
    UNION ALL SELECT 'fixed', 'underscore_ids', count(*) FROM device_documents WHERE contains(raw_id, '_')
    UNION ALL SELECT 'review', 'devices_without_location', count(device_id)
        FROM (SELECT device_id FROM device_documents GROUP BY device_id HAVING count(location_state) = 0)
    UNION ALL SELECT 'review', 'numeric_firmware_rows', count(*) FROM clean_device_telemetry
        WHERE regexp_full_match(firmware_version, '\d+\.\d+')
    UNION ALL SELECT 'review', 'missing_firmware_rows', count(*) - count(firmware_version) FROM clean_device_telemetry
)
SELECT 'devices' AS source, * FROM counts
