"""Record linkage jobs that match sign-ups to the other sources and report unmatched records."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.functions.dates import parse_iso_date
from peakledger.operators import identity, linking, notes, signups
from peakledger.operators.note_model import NoteModel, evaluate_claim_classifier
from peakledger.plans.tables import Inputs, open_tables
from peakledger.sources.scratch import materialize

# Default train/test cutoff: notes reviewed on or after this date form the test set.
TEST_REVIEWS_FROM = date(2025, 1, 1)


def link_customers(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Match each sign-up to a single customer by account number, allowing for missing leading zeros."""
    return open_tables(spark, inputs, store_dir).linked


def latest_enrollment(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return each customer's current enrollment, with its program name, type and rate."""
    return open_tables(spark, inputs, store_dir).current_enrollments


def first_signup_per_account(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return each account's earliest sign-up, which determines its original partner, zone and market."""
    return signups.get_first_signup_per_account(
        open_tables(spark, inputs, store_dir).signups
    )


def account_grid_context(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compute the mean grid demand across events and the number of peak-day events per linked account."""
    tables = open_tables(spark, inputs, store_dir)
    return linking.build_account_grid_context(
        tables.linked, tables.usage, tables.event_context
    )


def signup_master(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Return all sign-ups, matched or not, with customer, program, device, usage, grid context and funnel stage."""
    return open_tables(spark, inputs, store_dir).signup_master


def link_match_rates(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compute the match rate and unmatched count for each linking step."""
    return linking.compute_match_rates(
        open_tables(spark, inputs, store_dir).signup_master
    )


def link_losses(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Count sign-ups per partner that have no matching customer, thermostat or meter usage."""
    unmatched = linking.count_unmatched_signups(
        open_tables(spark, inputs, store_dir).signup_master, "partner_name"
    )
    return unmatched.orderBy("partner_name")


def funnel_stage_counts(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Count linked sign-ups and event master rows per funnel stage."""
    tables = open_tables(spark, inputs, store_dir)
    master = materialize(tables.signup_master, "signup-master")
    counts = linking.count_by_funnel_stage(
        master, linking.event_master(master, tables.reads)
    )
    return counts.orderBy(F.desc("signups"), "enrollment_funnel_stage")


def status_conflicts(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Compare portal and CRM statuses per partner to show where the two systems disagree."""
    tables = open_tables(spark, inputs, store_dir)
    return identity.count_status_conflicts(tables.linked, tables.current_enrollments)


def note_status_conflicts(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Find enrollments whose notes contradict their status, including the sentence to review.

    Notes are classified by a model trained on ``reviewed_notes``, falling back to phrase matching if there are none.
    """
    tables = open_tables(spark, inputs, store_dir)
    model = (
        NoteModel.learn(tables.raw.read("reviewed_notes"))
        if tables.raw.has("reviewed_notes")
        else None
    )
    return notes.find_note_status_conflicts(
        tables.enrollments, model.judge if model else notes.judge_by_phrases
    )


def note_claim_accuracy(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    as_of: date = TEST_REVIEWS_FROM,
) -> DataFrame:
    """Compute precision and recall for phrase matching and for the trained model.

    Notes reviewed on or after ``as_of`` form the test set; the model is trained on earlier reviews.
    """
    reviews = open_tables(spark, inputs, store_dir).raw.read("reviewed_notes")
    is_test = parse_iso_date("reviewed_on") >= as_of
    classifiers = {"phrases": notes.judge_by_phrases}
    if model := NoteModel.learn(reviews.filter(~is_test)):
        classifiers["model"] = model.judge
    test_set = reviews.filter(is_test)
    metrics = (
        evaluate_claim_classifier(test_set, classifier).select(
            F.lit(name).alias("method"), "*"
        )
        for name, classifier in classifiers.items()
    )
    return reduce(DataFrame.unionByName, metrics).orderBy("method", "claim")


def suggest_account_matches(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Fuzzy-match unmatched sign-ups to customers whose account number differs by a single typo."""
    tables = open_tables(spark, inputs, store_dir)
    return identity.suggest_account_matches(tables.linked, tables.customers)


def duplicate_customer_groups(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Assign every customer to a group of records connected by shared emails or accounts, for deduplication."""
    return identity.group_duplicate_customers(
        open_tables(spark, inputs, store_dir).raw.read("crm_customers")
    )
