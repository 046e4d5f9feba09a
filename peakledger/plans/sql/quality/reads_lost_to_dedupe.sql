SELECT utility_account_id, sent.meter_id, count(*) AS lost_reads, fsum(usage_kwh) AS lost_kwh
FROM (SELECT DISTINCT utility_account_id, meter_id, interval_start_local, usage_kwh FROM normal_reads) sent
JOIN clean_meter_reads kept USING (utility_account_id, interval_start_local, usage_kwh)
WHERE kept.meter_id <> sent.meter_id
GROUP BY ALL
