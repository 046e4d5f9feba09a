"""Schemas for all raw sources. Dirty columns are read as strings so that cleaning sees the original values."""

RAW_SCHEMAS = {
    "portal_signups": """
        device_serial string, partner_name string, customer_email string, utility_account_id string,
        utility_zone string, iso_market string, thermostat_model string, enrollment_date string,
        enrollment_status string, opt_out_date string, signup_incentive_paid string, annual_incentive_paid boolean
    """,
    "crm_customers": """
        customer_id string, full_name string, email string, address string, city string, state string, zip string,
        utility_account_number string, utility_name string, created_at string
    """,
    "crm_enrollments": """
        enrollment_id bigint, customer_id string, program_id bigint, partner_id bigint, enrolled_date string,
        status string, capacity_kw string, notes string
    """,
    "crm_programs": """
        program_id bigint, program_name string, iso_market string, utility_name string, program_type string,
        capacity_rate_per_kw double, season string
    """,
    "crm_partners": """
        partner_id bigint, partner_name string, api_endpoint string, contract_start_date string,
        revenue_share_pct double, contact_email string
    """,
    "dr_events": """
        event_id bigint, program_id bigint, event_date string, event_start_time string, event_end_time string,
        iso_market string, mw_called double, mw_delivered double, event_type string, temperature_f double
    """,
    "device_payloads": "response_id bigint, fetched_at timestamp_ntz, body string",
    "meter_reads": """
        utility_account_id string, meter_id string, interval_start_local string, interval_start_utc string,
        usage_kwh double, data_quality_flag string, event_id bigint, is_event_window int,
        source_file string, received_at timestamp_ntz
    """,
    "meter_history": """
        utility_account_id string, meter_id string, interval_start_local timestamp_ntz, usage_kwh double,
        data_quality_flag string
    """,
    "grid_demand": "period string, iso_market string, region string, demand_mwh double, avg_temperature_f double",
    "grid_payloads": "response_id bigint, iso_market string, fetched_at timestamp_ntz, body string",
    "reviewed_notes": "review_id bigint, reviewed_on string, status string, notes string, claim string",
}

CRM_TABLES = (
    "crm_customers",
    "crm_enrollments",
    "crm_programs",
    "crm_partners",
    "dr_events",
)

# Schema of a utility event file. The file name and arrival time are added from file metadata.
METER_FILE_SCHEMA = """
    utility_account_id string, meter_id string, interval_start_local string, interval_start_utc string,
    usage_kwh double, data_quality_flag string, event_id bigint, is_event_window int
"""

# JSON does not distinguish 80 from 80.0, so integer fields are read as doubles and cast afterwards.
DEVICE_RESPONSE_SCHEMA = """
    requested bigint,
    missing array<string>,
    devices array<struct<
        device_id string, firmware_version string, last_seen_timestamp double, battery_level double,
        connectivity_status string,
        location struct<zip string, state string, lat double, lon double>,
        runtime_history array<struct<
            date string, runtime_minutes double, setpoint_delta_f double, mode string, responded_to_event boolean
        >>
    >>
"""

GRID_RESPONSE_SCHEMA = (
    "response struct<data array<struct<period string, value string>>>"
)
