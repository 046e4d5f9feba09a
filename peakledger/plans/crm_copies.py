"""Parquet copies of the raw CRM tables, cached in the store so that each export is parsed only once.

The CSV exports contain multiline values, so each file must be parsed by a single task, and every scan of the CRM
database would issue another query. A refresh therefore lands these tables first, and downstream steps read the copies.
Later reports and refreshes reuse the copies as long as the export files are unchanged.
"""

from peakledger.sources.files import join_path
from peakledger.sources.raw import RawSources
from peakledger.sources.schemas import CRM_TABLES
from peakledger.sources.store import DatasetStore


def _landed_dataset_name(table: str) -> str:
    return join_path("landed", table)


def _has_current_copy(raw: RawSources, store: DatasetStore, table: str) -> bool:
    metadata = store.stamp(_landed_dataset_name(table))
    return (
        bool(metadata)
        and raw.needs_landing(table)
        and metadata["settings"] == raw.edition(table)
    )


def land_crm(raw: RawSources, run_store: DatasetStore, source: str) -> RawSources:
    """Land the source if needed and return sources that read the copy. Database sources are always reloaded."""
    if not raw.needs_landing(source):
        return raw
    if raw.crm is not None or not _has_current_copy(raw, run_store, source):
        # Capture the version before reading, so that an export replaced mid-read is landed again on the next run.
        source_version = raw.edition(source)
        run_store.write(
            _landed_dataset_name(source), raw.original(source), settings=source_version
        )
    return raw.with_copies({source: run_store.read(_landed_dataset_name(source))})


def with_landed_crm(raw: RawSources, store: DatasetStore) -> RawSources:
    """Return sources that read the stored copy of each CRM table that has not changed since it was landed."""
    unchanged_tables = [
        table for table in CRM_TABLES if _has_current_copy(raw, store, table)
    ]
    return raw.with_copies(
        {table: store.read(_landed_dataset_name(table)) for table in unchanged_tables}
    )
