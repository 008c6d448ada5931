"""Receipt and quarantine tables that ensure each inbox request is applied exactly once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortloom.operators import admission
from cohortloom.operators.admission import IS_REJECTED
from cohortloom.sources.warehouse import Append, Drop, Warehouse


@dataclass(frozen=True)
class IngestionTables:
    """The receipt and quarantine tables that track an inbox load."""

    name: str

    @property
    def receipts(self) -> str:
        """Name of the table with one row per processed request and its outcome."""
        return f"{self.name}_receipts"

    @property
    def quarantine(self) -> str:
        """Name of the table of rejected requests, with all their fields and the rejection reason."""
        return f"{self.name}_quarantine"

    def undecided(self, warehouse: Warehouse, requests: DataFrame) -> DataFrame:
        """Return the deduplicated requests that have no receipt yet."""
        if not warehouse.has(self.receipts):
            return admission.deduplicate_requests(requests)
        return admission.undecided(requests, warehouse.read(self.receipts))

    def record(self, receipts: DataFrame, validated_df: DataFrame) -> list[Append]:
        """Return changes that append ``receipts`` and quarantine rejected ``validated_df`` rows."""
        rejected_df = validated_df.filter(IS_REJECTED)
        return [Append(self.receipts, receipts), Append(self.quarantine, rejected_df)]

    def reset(self) -> list[Drop]:
        """Return changes that drop both tables so that every request is reprocessed."""
        return [Drop(self.receipts), Drop(self.quarantine)]


# Events are ingested into the campaign history either through the event log or directly.
EVENT_LOG_INGESTION = IngestionTables("event")
HISTORY_INGESTION = IngestionTables("campaign_history")


def ensure_ingestion_unused(warehouse: Warehouse, other: IngestionTables) -> None:
    """Raise ``ValueError`` if the ``other`` ingestion path already writes to the history."""
    if warehouse.has(other.receipts):
        raise ValueError(
            f"another job feeds the history of {warehouse.folder.path} (see {other.receipts}); "
            "running both would apply every event twice"
        )
