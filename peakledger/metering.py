"""Key columns and interval constants for meter data, shared across the library."""

ACCOUNT_COL = "utility_account_id"
METER_KEYS = (ACCOUNT_COL, "meter_id")
ACCOUNT_EVENT_KEYS = (ACCOUNT_COL, "event_id")
METER_EVENT_KEYS = (ACCOUNT_COL, "meter_id", "event_id")
METER_SLOT_KEYS = (*METER_EVENT_KEYS, "local_ts")

SLOT_MINUTES = 15
SLOTS_PER_HOUR = 60 // SLOT_MINUTES

# A utility's event file contains reads for the four hours before the event and the first two hours of the event.
SLOTS_BEFORE_EVENT = 16
SLOTS_PER_FILE = 24
