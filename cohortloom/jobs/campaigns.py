"""Jobs that write the campaign history, event-time campaign spells and reach sketches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from cohortloom.jobs.intake import HISTORY_INGESTION
from cohortloom.model import CAMPAIGN_HISTORY
from cohortloom.operators import campaigns, history, sketches
from cohortloom.operators.history import PERIOD_KEY
from cohortloom.sources.warehouse import (
    Layout,
    Replace,
    Upsert,
    Warehouse,
    id_range_partition_sql,
)

REPEATED_KEYS_TABLE = "campaign_history_repeated_keys"
SPELLS_TABLE = "campaign_spells"
REACH_TABLE = "campaign_reach_summaries"

# Partition current periods separately, by customer, so new events don't read or rewrite closed ones.
_CURRENT_PARTITION = f"concat('current-', {id_range_partition_sql('customer_id')})"
HISTORY_LAYOUT = Layout(
    partition=f"IF(current, {_CURRENT_PARTITION}, concat('closed-', {id_range_partition_sql('closed_by')}))",
    sequence="opened_by",
)


@dataclass(frozen=True)
class CampaignHistoryStore:
    """Reads a campaign history table and builds the changes to publish to it."""

    warehouse: Warehouse
    table: str = CAMPAIGN_HISTORY.name

    def exists(self) -> bool:
        return self.warehouse.has(self.table)

    def read(self) -> DataFrame:
        """Return the history periods without internal metadata columns."""
        return self.warehouse.read(self.table).select(*CAMPAIGN_HISTORY.columns)

    def highest_id(self) -> int:
        """Return the maximum id among events that opened a period."""
        return self.warehouse.highest(self.table)

    def built_from(self, events: DataFrame) -> Replace:
        """Return a change that rebuilds the history from the full event log."""
        return Replace(
            self.table, history.build_campaign_history(events), HISTORY_LAYOUT
        )

    def updated_with(self, events: DataFrame) -> Upsert:
        """Return an upsert that applies events sequentially, closing and opening periods atomically."""
        touches = campaigns.get_touches(events)
        partitions, min_id = self._partitions_in_reach(touches)
        existing_df = self.warehouse.read(self.table, partitions)
        changed_df = history.get_changed_periods(
            existing_df.filter(history.is_open_at(min_id)), touches
        )
        return Upsert(self.table, changed_df, PERIOD_KEY, partitions)

    def _partitions_in_reach(self, touches: DataFrame) -> tuple[list[str], int | None]:
        """Return the partitions that ``touches`` can affect and the minimum touch id.

        If ids arrive in order, only the current partitions for those customer ranges are affected.
        """
        if not self.warehouse.partitions(self.table):
            return [], None
        current_partitions = collect_set(expr(_CURRENT_PARTITION))
        partitions, min_id = touches.agg(current_partitions, F.min("id")).first()
        if min_id is not None and min_id < self.highest_id():
            closed_later_df = self.warehouse.read(self.table).filter(
                col("closed_by") > min_id
            )
            partitions += self.warehouse.partitions_of(self.table, closed_later_df)
        return partitions, min_id


def build_history(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Rebuild the history from the full log and write duplicate keys to ``REPEATED_KEYS_TABLE``.

    Receipts for events merged only into the old history are dropped in the same commit, so the
    next merge reapplies those events.
    """
    history_store = CampaignHistoryStore(warehouse)
    warehouse.publish(history_store.built_from(events), *HISTORY_INGESTION.reset())
    warehouse.publish(
        Replace(REPEATED_KEYS_TABLE, history.find_duplicate_keys(history_store.read()))
    )
    return history_store.read()


def build_spells(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Write the history rebuilt in event-time order to a table separate from the main history."""
    warehouse.publish(Replace(SPELLS_TABLE, history.merge_consecutive_touches(events)))
    return warehouse.read(SPELLS_TABLE)


def build_reach(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Write one sketch of the customers reached per campaign and month."""
    warehouse.publish(Replace(REACH_TABLE, sketches.build_reach_sketches(events)))
    return warehouse.read(REACH_TABLE)
