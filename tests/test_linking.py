"""Tests for linking sign-ups to customers and detecting duplicates and typos. All accounts and emails are synthetic."""

import random
from datetime import date

import pytest

from peakledger.operators import crm, identity, linking, signups
from peakledger.operators.components import find_component_roots
from peakledger.operators.telemetry import aggregate_device_telemetry
from peakledger.plans.tables import open_tables
from tests.support import collect_by_key, raw, values


def make_customers(spark, **accounts):
    rows = [
        dict(customer_id=customer_id, utility_account_number=account)
        for customer_id, account in accounts.items()
    ]
    return crm.repair_accounts(raw(spark, "crm_customers", rows))


def link_signups(spark, accounts, customers_df):
    rows = [
        dict(device_serial=str(index), utility_account_id=account)
        for index, account in enumerate(accounts)
    ]
    return linking.link_customers(
        signups.clean_signups(raw(spark, "portal_signups", rows)), customers_df
    )


@pytest.mark.parametrize(
    ("account", "customers", "expected"),
    [
        (
            " 0123456789.0",
            dict(b="0123456789", a="123456789"),
            ("b", "exact", "0123456789"),
        ),
        (
            "0123456789",
            dict(b="123456789", a="00123456789"),
            ("b", "padded_zero_fix", "123456789"),
        ),
        (
            "123456789",
            dict(b="0123456789", a="00123456789"),
            ("a", "padded_zero_fix", "00123456789"),
        ),
        ("4711", dict(b="4711", a="4711.0"), ("a", "padded_zero_fix", "0004711")),
        ("01234567890", dict(a="1234567890"), (None, "unmatched", "01234567890")),
        (None, dict(a=None, b="", c="0"), (None, "unmatched", None)),
    ],
)
def test_first_matching_tier_takes_precedence(spark, account, customers, expected):
    linked_df = link_signups(spark, [account], make_customers(spark, **customers))
    assert values(linked_df, "customer_id", "match_confidence", "link_account_id") == [
        expected
    ]


def test_enrollment_with_null_date_ranks_as_latest(spark):
    dates_by_customer = {
        "a": ["2024-05-01", "unknown", "2024-06-01"],
        "b": ["2024-05-01", "2024-05-01", "2023-01-01"],
    }
    rows = [
        dict(
            enrollment_id=index,
            customer_id=customer_id,
            program_id=9,
            enrolled_date=enrolled_date,
        )
        for customer_id, dates in dates_by_customer.items()
        for index, enrolled_date in enumerate(dates)
    ]
    enrollments_df = crm.clean_enrollments(raw(spark, "crm_enrollments", rows))
    latest_df = crm.get_latest_enrollments(
        enrollments_df, raw(spark, "crm_programs", [])
    ).orderBy("customer_id")
    assert values(latest_df, "enrollment_id", "enrolled_date") == [
        (1, None),
        (1, date(2024, 5, 1)),
    ]


def test_peak_events_can_be_counted_once_per_account(spark, sample_dir, sample_store):
    tables = open_tables(spark, sample_dir, sample_store)
    join_inputs = (
        tables.current_enrollments,
        aggregate_device_telemetry(tables.telemetry),
        tables.usage,
        tables.event_context,
    )
    master_df = linking.signup_master(
        tables.linked, *join_inputs, peaks_per_signup=False
    )
    context_df = linking.build_account_grid_context(
        tables.linked, tables.usage, tables.event_context
    )
    expected = collect_by_key(context_df, "link_account_id", "peak_events") | {
        None: None
    }
    assert (
        collect_by_key(master_df, "link_account_id", "peak_dispatch_events") == expected
    )


def reference_connected_components(edges):
    """Map each non-root node to the smallest node in its connected component, using label propagation."""
    roots = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unconverged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return {node: root for node, root in roots.items() if node != root}


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1200), 200)
    edges = [
        *((node, node + 1) for node in range(200)),
        *zip(shuffled, shuffled[1:], strict=False),
        *((2999, node) for node in range(2000, 2300)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)),
        (5000, 5000),
    ]
    roots_df = find_component_roots(spark.createDataFrame(edges, "one int, other int"))
    assert sorted(values(roots_df)) == sorted(
        reference_connected_components(edges).items()
    )


def test_duplicate_customers_are_grouped_transitively_ignoring_blank_keys(spark):
    match_keys = {
        "a": ("x@example.test", "1"),
        "b": ("x@example.test", "0042.0"),
        "c": ("y@example.test", " 42"),
        "d": ("X@example.test", "000"),
        "e": (" ", "0"),
        "f": (" ", None),
        "g": ("1", None),
    }
    rows = [
        dict(customer_id=customer_id, email=keys[0], utility_account_number=keys[1])
        for customer_id, keys in match_keys.items()
    ]
    grouped_df = identity.group_duplicate_customers(raw(spark, "crm_customers", rows))
    groups = collect_by_key(grouped_df, "customer_id", "group_id", "group_size")
    assert groups == dict.fromkeys("abc", ("a", 3)) | {
        customer_id: (customer_id, 1) for customer_id in "defg"
    }


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_account_suggestions_match_brute_force_comparison(spark):
    rng = random.Random(5)
    accounts = ["".join(rng.choices("12", k=rng.randint(8, 12))) for _ in range(600)]
    crm_accounts = {
        f"c{index}": account
        for index, account in enumerate(accounts[:300] + accounts[:20])
    }
    unmatched = set(accounts[300:]) - set(crm_accounts.values())
    pairs = [
        (account, customer_id)
        for account in unmatched
        for customer_id, crm_account in crm_accounts.items()
        if 9 <= len(account) <= 11
        and 9 <= len(crm_account) <= 11
        and is_one_edit_apart(account, crm_account)
    ]
    expected = [
        (account, customer_id, sum(other == account for other, _ in pairs))
        for account, customer_id in pairs
    ]

    customers_df = make_customers(spark, **crm_accounts)
    suggestions_df = identity.suggest_account_matches(
        link_signups(spark, accounts[300:], customers_df), customers_df
    )
    assert len(expected) > 100
    assert sorted(
        values(suggestions_df, "utility_account_id", "customer_id", "candidates")
    ) == sorted(expected)
