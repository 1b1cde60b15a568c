"""Storage and compaction of the calendar change log."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, unix_date, when

from nightledger.incremental.nights import night_reject_reason
from nightledger.model.calendar import NIGHT_KEY
from nightledger.operators.dedup import last_per_key
from nightledger.sources.feeds import CHANGE_ORDER
from nightledger.storage.tables import TableStore

log = logging.getLogger(__name__)

CHANGE_LOG = "calendar_log"


class CompactionResult(NamedTuple):
    rows_before: int
    rows_after: int


def append_batch(store: TableStore, batch: DataFrame) -> int:
    """Append a batch to the change log, including duplicates, and return the number of rows written."""
    with store.changing() as staged:
        staged[CHANGE_LOG] = store.stage_change(CHANGE_LOG, batch)
    return staged[CHANGE_LOG].rows_written


def compact_log(store: TableStore, retention_days: int) -> CompactionResult:
    """Deduplicate the log and, before the retention cutoff, keep only the latest change for each night.

    State from the cutoff onwards is unaffected. The cutoff is ``retention_days`` before the start of the day of the
    latest change. Superseded files are deleted if this store instance wrote them, and are otherwise reported by
    ``unused_folders``.
    """
    with store.changing() as staged:
        changes = store.read(CHANGE_LOG)
        change_day = unix_date(to_date("changed_at"))
        rows_before, latest_day = changes.agg(count("*"), F.max(change_day)).first()
        is_compactable = (
            change_day < (latest_day or 0) - retention_days
        ) & night_reject_reason().isNull()
        # Deduplicate valid changes before the cutoff by night, and all other changes by night and update_id.
        keyed_changes = changes.withColumn(
            "own_group", when(~is_compactable, col("update_id"))
        )
        compacted = last_per_key(keyed_changes, [*NIGHT_KEY, "own_group"], CHANGE_ORDER)
        staged[CHANGE_LOG] = store.stage(CHANGE_LOG, compacted.select(*changes.columns))
    result = CompactionResult(rows_before, staged[CHANGE_LOG].rows_written)
    unused_folders = store.free_own_folders()
    log.info(
        "Compacted the log from %d to %d rows; %d folders of earlier runs are unused",
        *result,
        len(unused_folders)
    )
    return result
