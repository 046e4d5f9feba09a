SELECT * EXCLUDE (response_id, fetched_at, place, raw_id, entry_place) FROM device_days
