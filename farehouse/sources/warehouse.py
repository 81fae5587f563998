"""Definitions of the warehouse tables used by the jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse import schemas
from farehouse.session import configure
from farehouse.sources.day_table import DayTable
from farehouse.sources.landing import JSON_WRITE_OPTIONS
from farehouse.sources.scratch import new_scratch_path
from farehouse.sources.summary_table import SummaryTable


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under one root path, on any file system Spark can write to."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        configure(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def raw_responses(self) -> DayTable:
        """All raw responses, with their request keys."""
        return self._by_day("raw_responses", schemas.RAW_RESPONSES, "pull_date")

    @property
    def quotes(self) -> DayTable:
        """The quote fact table, which holds the price history."""
        return self._by_day("quote_fact", schemas.STORED_QUOTES, schemas.PULL_DATE)

    @property
    def clean_quotes(self) -> DayTable:
        """The deduplicated price history, keeping the first quote in each group of duplicates."""
        return self._by_day(
            "clean_quotes", f"{schemas.QUOTES}, n_copies bigint", schemas.PULL_DATE
        )

    @property
    def imported_ids(self) -> SummaryTable:
        """Imported quote IDs that new IDs must not collide with, stored so loads need not scan the history."""
        return SummaryTable(self.spark, f"{self.root}/imported_ids", "quote_id bigint")

    @property
    def appended_ids(self) -> SummaryTable:
        """Each day's quote ID high-water mark as of the last append, so the next append only scans above it."""
        return SummaryTable(self.spark, f"{self.root}/appended_ids", "quote_id bigint")

    @property
    def statuses(self) -> DayTable:
        """The validation status of every classified response."""
        return self._by_day("statuses", schemas.STATUSES, "pull_date")

    @property
    def rejects(self) -> DayTable:
        """Quarantined responses that produced no quote, with the rejection reason."""
        return self._by_day("rejects", schemas.REJECTS, "pull_date")

    @property
    def deal_snapshots(self) -> DayTable:
        """Snapshots of the deals from past run dates."""
        return self._by_day("deal_snapshots", schemas.DEALS, "deal_date")

    @property
    def current_fares(self) -> DayTable:
        """The latest fare per route and weekend."""
        return self._by_day("current_fares", schemas.CURRENT_FARES, "weekend_start")

    @property
    def payloads(self) -> DayTable:
        """JSON Lines payloads, one per subscriber and day."""
        path = f"{self.root}/payloads"
        return DayTable(
            self.spark, path, schemas.PAYLOADS, "deal_date", "json", JSON_WRITE_OPTIONS
        )

    @property
    def stale_objects(self) -> DayTable:
        """Keys of published objects that a rerun for the same date no longer produces."""
        return self._by_day(
            "stale_objects", "object_key string, run_date date", "run_date"
        )

    @property
    def route_totals(self) -> SummaryTable:
        """Running price totals per route."""
        return SummaryTable(
            self.spark, f"{self.root}/route_totals", schemas.ROUTE_TOTALS
        )

    @property
    def monthly_totals(self) -> DayTable:
        """Price totals per route and pull month, so daily runs need not rescan quotes from closed months."""
        return self._by_day(
            "monthly_totals", f"{schemas.ROUTE_TOTALS}, pull_month date", "pull_month"
        )

    @property
    def coverage_sketches(self) -> SummaryTable:
        """One compact, mergeable sketch per pull date."""
        return SummaryTable(
            self.spark, f"{self.root}/coverage_sketches", schemas.COVERAGE_SKETCHES
        )

    @property
    def unusable_signups(self) -> SummaryTable:
        """Sign-ups that cannot be emailed, with the rejection reason."""
        return SummaryTable(
            self.spark,
            f"{self.root}/unusable_signups",
            f"{schemas.SUBSCRIBERS}, reason string",
        )

    def read_deals(self, run_date: date | None = None) -> DataFrame:
        """Read the last committed deals. Raises ``LookupError`` if they were not built for the given ``run_date``."""
        if run_date and run_date.isoformat() not in self._deals.loads():
            raise LookupError(f"the deals table was not built for {run_date}")
        return self._deals.read()

    def fare_tables(self) -> dict[str, DataFrame]:
        """Return the price history and the deals, keyed by table name."""
        return {"quote_fact": self.quotes.read(), "deals": self.read_deals()}

    def replace_deals(self, deals_df: DataFrame, run_date: date) -> None:
        """Atomically overwrite the deals table. Readers see the previous snapshot until the write commits."""
        self._deals.restart(deals_df, [run_date.isoformat()])

    @property
    def _deals(self) -> SummaryTable:
        return SummaryTable(self.spark, f"{self.root}/deals", schemas.DEALS)

    def _by_day(self, table_name: str, schema: str, partition_column: str) -> DayTable:
        return DayTable(
            self.spark, f"{self.root}/{table_name}", schema, partition_column
        )
