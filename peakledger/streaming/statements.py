"""A settlement statement that is issued once and then corrected by adjustments."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from peakledger.metering import ACCOUNT_COL, ACCOUNT_EVENT_KEYS
from peakledger.operators.keyed import lookup_join
from peakledger.operators.settlement import diff_statements
from peakledger.sources.scratch import materialize, working_space
from peakledger.sources.store import DatasetStore
from peakledger.sources.versioned import AppendTable, MergeTable
from peakledger.streaming.ledgers import event_partition
from peakledger.streaming.read_index import ReadIndex

STATEMENT_SCHEMA = """
    event_id bigint, event_date string, customer_id string, enrollment_id bigint, full_name string,
    utility_account_id string, utility_name string, program_name string, baseline_kwh double, event_kwh double,
    baseline_kw double, event_kw double, reduction_kw double, revenue_usd double, negative_reduction_flag int
"""
ADJUSTMENT_SCHEMA = """
    event_id bigint, utility_account_id string, enrollment_id bigint, customer_id string, change_type string,
    previous_revenue_usd double, revenue_usd double, adjustment_usd double
"""
SCOPE_SCHEMA = "utility_account_id string, event_id bigint"
FILE_SCHEMA = "source_file string, received_at timestamp_ntz"
FILE_KEY = ("source_file", "received_at")


def _filter_reads(raw_reads: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter reads to the files or accounts in ``keys_df``."""
    return lookup_join(
        raw_reads,
        keys_df,
        keys_df.columns,
        "left_semi",
        spread_by=["meter_id", "interval_start_local"],
    )


def _filter_statement_lines(
    statement: DataFrame, scope: DataFrame, how: str
) -> DataFrame:
    return lookup_join(
        statement, scope, ACCOUNT_EVENT_KEYS, how, spread_by=["enrollment_id"]
    )


class StatementLedger:
    """The statement, its adjustments, and the meter files that it covers. ``settle`` computes lines from raw reads.

    A revision uses the same version in all tables. It commits its files first, then its scope (the affected accounts
    and events), and then the recomputed lines for that scope. The adjustments and the statement are derived from
    these records alone, and the statement is committed last. Each adjustment is therefore issued exactly once,
    regardless of retries or where a run fails.
    """

    def __init__(
        self,
        store: DatasetStore,
        index: ReadIndex,
        settle: Callable[[DataFrame], DataFrame],
    ):
        self.spark = store.spark
        self.index = index
        self.settle = settle
        self.settled_files = AppendTable(
            store.spark, store.path("settled_files"), FILE_SCHEMA
        )
        self.scope = MergeTable(store.spark, store.path("restated_scope"), SCOPE_SCHEMA)
        self.restated = MergeTable(
            store.spark, store.path("restated_lines"), STATEMENT_SCHEMA
        )
        self.adjustments = AppendTable(
            store.spark, store.path("adjustments"), ADJUSTMENT_SCHEMA
        )
        self.statement = MergeTable(
            store.spark, store.path("statement"), STATEMENT_SCHEMA, event_partition()
        )

    def is_issued(self) -> bool:
        """Return whether a statement has been issued."""
        return self.statement.next_version() > 0

    def issue(self, raw_reads: DataFrame) -> None:
        """Compute and commit the initial statement from the given reads."""
        self.settled_files.commit(raw_reads.select(*FILE_KEY).distinct(), version=0)
        self.statement.commit(
            self.settle(_filter_reads(raw_reads, self.settled_files.read())), version=0
        )

    def revise(self, new_reads: DataFrame) -> None:
        """Update the statement and issue adjustments for the differences.

        ``new_reads`` holds the raw reads received since the last completed revision. Earlier files are scanned only
        if the index lists them for the affected accounts and events.
        """
        if self.statement.next_version() < self.settled_files.next_version():
            self._complete_revision(new_reads)
        late_files = (
            new_reads.select(*FILE_KEY)
            .distinct()
            .join(self.settled_files.read(), list(FILE_KEY), "left_anti")
        )
        if not late_files.isEmpty():
            self.settled_files.commit(late_files)
            self._complete_revision(new_reads)
            self.settled_files.fold()

    def _complete_revision(self, new_reads: DataFrame) -> None:
        """Recompute and diff only the lines in scope, and rewrite only the event partitions that changed."""
        version = self.statement.next_version()
        with working_space(self.spark):
            self.index.update()
            late_reads = _filter_reads(
                new_reads, self.settled_files.written_by(version)
            )
            self.scope.commit(self.index.touched_by(late_reads), version, replacing={0})
            scope = self.scope.read()

            account_reads = _filter_reads(
                self.index.reads_behind(scope), scope.select(ACCOUNT_COL)
            )
            lines = self.settle(_filter_reads(account_reads, self.settled_files.read()))
            self.restated.commit(
                _filter_statement_lines(lines, scope, "left_semi"),
                version,
                replacing={0},
            )
            current = self.restated.read()

            existing = self.statement.read(self.statement.parts_of(scope))
            previous = materialize(
                _filter_statement_lines(existing, scope, "left_semi"), "previous-lines"
            )
            self.adjustments.commit(diff_statements(previous, current), version)

            partitions = self.statement.parts_of(
                current.exceptAll(previous).union(previous.exceptAll(current))
            )
            retained = _filter_statement_lines(
                self.statement.read(partitions), scope, "left_anti"
            )
            self.statement.commit(
                retained.union(current.filter(event_partition().isin(partitions))),
                version,
                replacing=partitions,
            )
