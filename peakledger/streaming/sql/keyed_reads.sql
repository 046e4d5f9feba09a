-- The raw reads that can be placed in account, meter, event and time.
SELECT * FROM normal_reads
WHERE utility_account_id IS NOT NULL AND meter_id IS NOT NULL AND event_id IS NOT NULL AND local_ts IS NOT NULL
