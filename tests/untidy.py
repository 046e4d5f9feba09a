"""Generate small input tables with frequent ties, duplicates, nulls and malformed values.

All names, accounts and emails are synthetic, and strings are corrupted on purpose.
"""

import json
import random
from datetime import date, datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")
MARKETS = ["LAKEISO", "RIDGEISO", "TIDEISO"]
PARTNERS = ["Quillheat", "Ombrel Home", "vurnelo", "Brisköl"]
ZONES = [f"Zone {letter}" for letter in "ABCDE"]

# Events on both DST transitions, around New Year, across midnight, off the quarter hour and twice on one day.
EVENT_STARTS = [
    datetime(2024, 1, 9, 14, 0),
    datetime(2024, 3, 10, 4, 0),
    datetime(2024, 7, 20, 14, 0),
    datetime(2024, 7, 20, 15, 30),
    datetime(2024, 7, 24, 14, 5),
    datetime(2024, 8, 20, 14, 0),
    datetime(2024, 8, 30, 23, 0),
    datetime(2024, 11, 3, 2, 0),
]


class DirtyDataGenerator(random.Random):
    def mostly(self, default, *edge_cases, rate=0.15):
        return self.choice(edge_cases) if self.random() < rate else default

    def respelled(self, account):
        typo = account[:4] + self.choice(["", "7", "77"]) + account[5:]
        variants = [
            account.lstrip("0"),
            f"0{account}",
            f"{account}.0",
            f" {account}\t",
            f"{account} .0",
            typo,
            typo,
        ]
        return self.mostly(account, *variants, None, "", " ", "NA", "000", rate=0.45)

    def day(self, start_date=date(2023, 1, 1), span=760):
        return start_date + timedelta(self.randrange(span))

    def day_text(self):
        day = self.mostly(
            self.day(),
            date(2024, 12, 30),
            date(2025, 1, 1),
            date(2023, 8, 31),
            date(2024, 11, 24),
        )
        variants = [
            f"{day:%m/%d/%Y}",
            f"{day.month}/{day.day}/{day.year}",
            f" {day} ",
            "02/30/2024",
            "soon",
            "",
            None,
        ]
        return self.mostly(str(day), *variants, rate=0.4)

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def generate_dirty_tables(seed):
    """Return generated rows for every raw source, keyed by table name."""
    rng = DirtyDataGenerator(seed)
    accounts = [
        f"{rng.randrange(10**8, 10**9 * rng.choice([1, 10])):010d}" for _ in range(14)
    ]
    accounts += ["0004711", "012A", "0"]
    serials = [f"TH-{index}" for index in range(40)]
    meters = [
        (account, f"M{index}")
        for index, account in enumerate([*accounts, *accounts[:1] * 3, "4711"])
    ]
    return {
        "portal_signups": rng.with_repeats(
            [_generate_signup(rng, accounts, serials) for _ in range(160)]
        ),
        "crm_customers": [
            _generate_customer(rng, index, accounts) for index in range(40)
        ],
        "crm_enrollments": [
            _generate_enrollment(rng, enrollment_id) for enrollment_id in range(110)
        ],
        "crm_programs": [
            _generate_program(rng, program_id) for program_id in range(1, 5)
        ],
        "crm_partners": [
            dict(
                partner_id=index,
                partner_name=name,
                contract_start_date="2021-01-01",
                revenue_share_pct=index / 8,
            )
            for index, name in enumerate(
                ["Quillheat", "Ombrel Home", "Quillheat"], start=1
            )
        ],
        "dr_events": _generate_events(rng),
        "device_payloads": [
            _generate_device_response(rng, response_id, serials)
            for response_id in range(50)
        ],
        "meter_reads": rng.with_repeats(list(_generate_reads(rng, meters))),
        "meter_history": rng.with_repeats(list(_generate_history(rng, meters))),
        "grid_demand": rng.with_repeats(list(_generate_grid_demand(rng))),
        "grid_payloads": [
            _generate_grid_response(rng, response_id) for response_id in range(20)
        ],
        "reviewed_notes": [_generate_review(rng, review_id) for review_id in range(40)],
    }


def _generate_review(rng, review_id):
    notes, claim = rng.choice(
        [
            ("Opted out by letter.", "out"),
            ("Tenant pays.", "none"),
            ("Still enrolled.", "in"),
        ]
    )
    return dict(
        review_id=review_id,
        reviewed_on=rng.mostly(str(rng.day(date(2024, 10, 1), 120)), "lately"),
        status="active",
        notes=rng.mostly(notes, None, "", "...", f"{notes}\nTenant pays.", rate=0.3),
        claim=rng.mostly(claim, None, "maybe"),
    )


def _generate_signup(rng, accounts, serials):
    serial = rng.choice(serials)
    serial_variants = [serial.replace("-", "_"), serial.lower(), f" {serial}"]
    return dict(
        device_serial=rng.mostly(serial, *serial_variants, None, "N/A", rate=0.3),
        partner_name=rng.mostly(
            rng.choice(PARTNERS), None, "QUILLHEAT", "null", "Unknown"
        ),
        customer_email=rng.mostly("home@example.test", None, "", "nan"),
        utility_account_id=rng.respelled(rng.choice(accounts)),
        utility_zone=rng.mostly(rng.choice(ZONES), None),
        iso_market=rng.mostly(rng.choice(MARKETS), None, "lakeiso"),
        thermostat_model=rng.choice(["one, pro", 'Q "5"', None]),
        enrollment_date=rng.day_text(),
        enrollment_status=rng.choice(
            [
                "active",
                "ACTIVE",
                "Enrolled",
                " active\t",
                "pending",
                "waitlist",
                " ",
                None,
            ]
        ),
        opt_out_date=rng.mostly(
            None, rng.day_text(), rng.day_text(), " ", "N/A", "by phone", rate=0.35
        ),
        signup_incentive_paid=rng.choice(
            ["True", " YES ", "1", "no", "0", "y", "", None]
        ),
        annual_incentive_paid=rng.choice([True, False, None]),
    )


def _generate_customer(rng, index, accounts):
    return dict(
        customer_id=f"c{index * 37 % 101}",
        full_name=f"Person {index}",
        email=rng.mostly(
            f"p{rng.randrange(70)}@example.test",
            None,
            "",
            " ",
            "P1@example.test",
            rate=0.3,
        ),
        address=rng.choice(["1 Main Street,\nrear flat", None]),
        state="XX",
        utility_account_number=rng.respelled(rng.choice(accounts)),
        utility_name=rng.choice(ZONES),
        created_at="2023-01-01 00:00:00",
    )


def _generate_enrollment(rng, enrollment_id):
    day = rng.mostly(
        rng.day(span=640),
        date(2024, 7, 20),
        date(2024, 3, 1),
        date(2024, 3, 2),
        rate=0.3,
    )
    timestamps = [
        f"{day}T22:00:00-05:00",
        f"{day}T01:00:00+02:30",
        f"{day} 09:13:48",
        f" {day}T23:59:59Z\n",
    ]
    return dict(
        enrollment_id=enrollment_id,
        customer_id=f"c{rng.randrange(44) * 37 % 101}",
        program_id=rng.mostly(rng.randint(1, 3), 9),
        partner_id=rng.randint(1, 4),
        enrolled_date=rng.mostly(
            str(day),
            *timestamps,
            f"{day}T25:00:00",
            "2024-02-30",
            "unknown",
            "",
            rate=0.4,
        ),
        status=rng.mostly(
            "active",
            "Active",
            "active ",
            "pending",
            "opted_out",
            "suspended",
            rate=0.35,
        ),
        capacity_kw=rng.choice(
            ["1.5", "0.7 kW", "2KW", "1,5", "-1e-1", ".5", "0", "NaN", "1d", None]
        ),
        notes=rng.choice([None, "", " ", "Tenant pays.", "Opted out by letter."]),
    )


def _generate_program(rng, program_id):
    return dict(
        program_id=program_id,
        program_name=f"Program {program_id}",
        iso_market=rng.choice(MARKETS),
        utility_name=rng.choice(ZONES),
        program_type=rng.choice(["capacity_dr", "economic_dr", "pilot"]),
        capacity_rate_per_kw=[None, 8.5, 9.15, None, 6.0][program_id],
    )


def _generate_events(rng):
    events = [
        dict(
            event_id=event_id,
            program_id=rng.mostly(rng.randint(1, 3), 4, 9),
            event_date=f"{start:%Y-%m-%d}",
            event_start_time=f"{start:%H:%M}",
            event_end_time="18:00",
            iso_market=rng.choice(MARKETS),
            mw_called=rng.choice([0.0, 2.0, 8.0]),
            mw_delivered=rng.choice([None, 1.699, 1.399, 1.7, 6.9]),
            event_type="capacity_dr",
            temperature_f=rng.choice([None, 88.0, 97.0]),
        )
        for event_id, start in enumerate([*EVENT_STARTS, *EVENT_STARTS[2:4]])
    ]
    events[-1]["event_date"] = "2024-7-20"
    events[-2]["event_start_time"] = "2 pm"
    return events


def _generate_device_document(rng, serials):
    def generate_runtime_entry(day):
        return dict(
            date=rng.mostly(str(day), None, "2024-13-01", rate=0.05),
            runtime_minutes=rng.mostly(rng.randrange(600), None, "many"),
            setpoint_delta_f=rng.choice([1.5, -2, None]),
            mode="cool",
            responded_to_event=rng.choice([True, False, False, False, None]),
        )

    serial = rng.mostly(rng.choice(serials[6:]), "XX-1", "th-2", " TH-3")
    last_day = rng.choice(EVENT_STARTS).date()
    document = dict(
        device_id=rng.mostly(serial.replace("-", "_"), serial, None),
        firmware_version=rng.choice([6.4, 12, "6.4.2", "8.15", None]),
        last_seen_timestamp=rng.mostly(
            1_737_000_000 + 86_400 * rng.randrange(20), None, "never", rate=0.4
        ),
        battery_level=rng.choice([None, 45, "low"]),
        connectivity_status=rng.choice(["online", "offline", None]),
        location=rng.mostly(
            dict(zip="01234", state="XX", lat=38.5, lon=-80),
            None,
            {},
            "unknown",
            rate=0.6,
        ),
        runtime_history=rng.mostly(
            [
                generate_runtime_entry(last_day - timedelta(rng.randrange(3)))
                for _ in range(3)
            ],
            [],
            None,
            [None],
        ),
        room='café "blue"',
    )
    return {field: value for field, value in document.items() if rng.random() > 0.04}


def _generate_device_response(rng, response_id, serials):
    documents = [
        rng.mostly(_generate_device_document(rng, serials), None, 7, rate=0.04)
        for _ in range(rng.randrange(6))
    ]
    requested = rng.mostly(5, None)
    missing = [rng.choice(serials).replace("-", "_")]
    body = json.dumps(dict(requested=requested, missing=missing, devices=documents))
    invalid_bodies = [
        None,
        body[:-2],
        f"{body} oops",
        "<html>",
        '{"error": "busy", "requested": 3, "missing": ["TH_0"]}',
    ]
    return dict(
        response_id=response_id,
        fetched_at=datetime(2025, 2, rng.randint(1, 9)),
        body=rng.mostly(
            body, *invalid_bodies, body.replace('"', "'"), f"[{body}]", rate=0.2
        ),
    )


def _generate_slots(start, before):
    return [start + timedelta(minutes=15 * step) for step in range(-before, 8)]


def _generate_usage(rng, base_kwh):
    usage_kwh = round(base_kwh * rng.choice([0.8, 1.0, 1.05, 1.20005, 1.4]), 5)
    return rng.mostly(usage_kwh, None, -0.1, 0.0, -0.0, NAN, INFINITY, 40.0, rate=0.03)


def _generate_reads(rng, meters):
    for event_id, start in [
        *enumerate(EVENT_STARTS),
        (8, datetime(2024, 7, 22, 14)),
        (99, datetime(2024, 8, 22, 14)),
    ]:
        for account, meter_id in rng.sample(meters, 14):
            coverage = rng.choice([1.0, 1.0, 0.9, 0.1])
            for time in _generate_slots(start, before=16):
                for delay_days, suffix, probability in (
                    (1, "", coverage),
                    (38, "_r1", 0.08),
                ):
                    if rng.random() < probability:
                        time_variants = [
                            None,
                            "",
                            "no clock",
                            str(time + timedelta(seconds=30)),
                            time.isoformat(),
                        ]
                        yield dict(
                            utility_account_id=rng.mostly(account, None, "", rate=0.01),
                            meter_id=rng.mostly(meter_id, None, "", rate=0.01),
                            interval_start_local=rng.mostly(
                                str(time), *time_variants, rate=0.02
                            ),
                            interval_start_utc=rng.mostly(
                                str(time + timedelta(hours=5)),
                                None,
                                "",
                                "late",
                                rate=0.4,
                            ),
                            usage_kwh=_generate_usage(
                                rng,
                                0.7 if time >= start and rng.random() < 0.6 else 1.0,
                            ),
                            data_quality_flag=rng.mostly("A", "E", "E", "e", "", None),
                            event_id=rng.mostly(event_id, None, 9, rate=0.01),
                            is_event_window=rng.mostly(
                                int(time >= start),
                                None,
                                2,
                                int(time < start),
                                rate=0.02,
                            ),
                            source_file=f"interval_event_{event_id}{suffix}.csv",
                            received_at=start + timedelta(days=delay_days),
                        )


def _generate_history(rng, meters):
    for account, meter_id in meters[2:]:
        coverage = rng.choice([0.08, 0.35, 0.35])
        variation_kwh = rng.choice([0.0, 0.2, 0.9])
        for start in EVENT_STARTS:
            for days_before in range(48):
                if rng.random() < coverage:
                    base_kwh = 1 + variation_kwh * rng.choice([-1, 0, 1])
                    for time in _generate_slots(
                        start - timedelta(days_before), before=rng.choice([0, 8, 8])
                    ):
                        yield dict(
                            utility_account_id=rng.mostly(account, None, rate=0.002),
                            meter_id=rng.mostly(meter_id, None, "", rate=0.002),
                            interval_start_local=rng.mostly(
                                time, None, time + timedelta(seconds=20), rate=0.01
                            ),
                            usage_kwh=_generate_usage(rng, base_kwh),
                            data_quality_flag=rng.mostly("A", "E", None, rate=0.01),
                        )


def _generate_grid_demand(rng):
    for market in MARKETS:
        for day in (date(2023, 11, 1) + timedelta(offset) for offset in range(380)):
            if rng.random() < 0.85 and (market != "TIDEISO" or not 6 <= day.month <= 9):
                yield dict(
                    period=rng.mostly(
                        str(day), None, f" {day}", "2024-02-30", rate=0.03
                    ),
                    iso_market=rng.mostly(market, None, "", rate=0.03),
                    region=rng.choice([" Core ", "", None]),
                    demand_mwh=rng.mostly(
                        rng.choice([50.0, 60.5, 70.25, 80.0]),
                        None,
                        NAN,
                        INFINITY,
                        rate=0.05,
                    ),
                    avg_temperature_f=rng.mostly(
                        round(rng.uniform(60, 99), 1), None, NAN
                    ),
                )


def _generate_grid_response(rng, response_id):
    daily_records = [
        dict(
            period=rng.mostly(str(rng.day(date(2024, 11, 10), 10)), None, "today"),
            value=rng.choice([61, 62.5, "63", "6.4e1", "withheld", "NaN", None]),
        )
        for _ in range(rng.randrange(6))
    ]
    body = json.dumps(dict(response=dict(total=len(daily_records), data=daily_records)))
    return dict(
        response_id=response_id,
        iso_market=rng.choice(MARKETS),
        fetched_at=datetime(2024, 12, rng.randint(1, 3)),
        body=rng.mostly(
            body,
            None,
            body[:-1],
            '{"error": "busy"}',
            '{"response": {"data": 3}}',
            rate=0.25,
        ),
    )
