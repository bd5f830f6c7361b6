"""DataFrames derived on demand from a pipe register and its break log, without writing output tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from mainstay.operators import curated, ledger, panel, staging
from mainstay.operators.joins import HotKeys
from mainstay.operators.matching import (
    MATCH_FIELDS,
    match_events,
    reliable_breaks,
    with_same_day_counts,
)
from mainstay.operators.standardize import (
    join_and_parse,
    parse_cells,
    parsed_cell,
    standardize_assets,
    standardize_events,
)
from mainstay.schemas import RECORD_NUMBER, SOURCES, WATER_BREAKS, WATER_MAINS
from mainstay.sources.raw import read_source
from mainstay.sources.storage import checkpoint
from mainstay.sources.tables import read_table, table_path
from mainstay.timeline import Timeline

# Register columns used for modelling and prioritisation.
MODEL_FIELDS = (
    "source_object_id",
    "asset_id",
    "installation_date",
    "material",
    "pipe_size",
    "length_m",
    "pressure_zone",
    "criticality",
    "condition_score",
)


@dataclass(frozen=True)
class Network:
    raw_assets: DataFrame
    raw_events: DataFrame
    timeline: Timeline = Timeline()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        timeline: Timeline = Timeline(),
        check_columns: bool = False,
    ) -> "Network":
        """Read both source tables from `data_dir`. With `check_columns`, reject missing or extra columns."""
        if check_columns:
            return cls(
                *(
                    read_source(spark, table_path(data_dir, source.name), source)
                    for source in SOURCES
                ),
                timeline,
            )
        return cls(
            *(read_table(spark, data_dir, source.name) for source in SOURCES), timeline
        )

    @cached_property
    def _hot_in_register(self) -> HotKeys:
        return HotKeys(self.raw_assets, [[parsed_cell(WATER_MAINS, "asset_id")]])

    @cached_property
    def _hot_in_log(self) -> HotKeys:
        """A single hot-key sketch covering all of the log's join keys: event ID, asset ID, and (asset ID, day)."""
        event_id, asset_id, incident_date = map(
            partial(parsed_cell, WATER_BREAKS),
            ("event_id", "related_asset_id", "incident_date"),
        )
        return HotKeys(
            self.raw_events,
            [[event_id], [asset_id], [asset_id, f"date({incident_date})"]],
        )

    @cached_property
    def assets(self) -> DataFrame:
        """The standardised register, pruned to the columns the models need."""
        return standardize_assets(
            self.raw_assets.selectExpr(*MODEL_FIELDS), hot=self._hot_in_register
        )

    def matched(self, *extra_fields: str, keep_raw: bool = False) -> DataFrame:
        """Return the matched break log, pruned to the columns needed for matching plus `extra_fields`."""
        events = standardize_events(
            self.raw_events.selectExpr(*MATCH_FIELDS, *extra_fields),
            keep_raw,
            self._hot_in_log,
        )
        register = parse_cells(
            self.raw_assets.select(RECORD_NUMBER, "asset_id", "installation_date"),
            WATER_MAINS,
        )
        return match_events(events, register, hot=self._hot_in_log)

    @cached_property
    def breaks(self) -> DataFrame:
        return reliable_breaks(self.matched())

    @cached_property
    def panel(self) -> DataFrame:
        return panel.feature_panel(
            self.assets, self.breaks, self.timeline, check_keys=False
        )

    @cached_property
    def survival_panel(self) -> DataFrame:
        return panel.survival_panel(self.assets, self.breaks, self.timeline)

    def snapshot(
        self, *extra_fields: str, scoring_date: datetime | None = None
    ) -> DataFrame:
        """Return the pipes to score, with their criticality and any `extra_fields` from the register."""
        as_of_date = self.timeline.scoring_date(scoring_date)
        return panel.scoring_snapshot(
            self.assets, self.breaks, as_of_date, ("criticality", *extra_fields)
        )

    def snapshot_and_outcomes(self, *extra_fields: str) -> tuple[DataFrame, DataFrame]:
        """Compute `snapshot` and `curated_breaks` from a single checkpoint of the matched log.

        The curated layer differs only in accepting breaks on the installation day that precede the installation time.
        """
        on_install_day = "event_disposition = 'event_before_install' AND incident_date >= date(matched_installation_date)"
        valid_events = self.matched().filter(f"reliable_event OR ({on_install_day})")
        outcomes = checkpoint(
            valid_events.selectExpr(
                "related_asset_id AS asset_id", "incident_date", "reliable_event"
            )
        )
        history = outcomes.filter("reliable_event")
        passthrough_columns = ("criticality", *extra_fields)
        return (
            panel.scoring_snapshot(
                self.assets, history, self.timeline.cutoff, passthrough_columns
            ),
            outcomes,
        )

    @cached_property
    def audited_assets(self) -> DataFrame:
        """The standardised register with all columns and their raw values."""
        return standardize_assets(
            self.raw_assets, keep_raw=True, hot=self._hot_in_register
        )

    @cached_property
    def audited_events(self) -> DataFrame:
        """The matched break log with all columns, their raw values and same-day counts.

        Flags are computed on a narrow projection and joined back last, so the wide rows are shuffled at most once.
        """
        event_flags = with_same_day_counts(self.matched(), self._hot_in_log)
        return join_and_parse(self.raw_events, WATER_BREAKS, event_flags, MATCH_FIELDS)

    @cached_property
    def event_issues(self) -> DataFrame:
        """Data quality issues in the break log. The rules need few columns, so these are passed through matching."""
        extra_fields = sorted(
            {rule.field for rule in ledger.EVENT_RULES}.difference(MATCH_FIELDS)
        )
        return ledger.event_issues(
            with_same_day_counts(
                self.matched(*extra_fields, keep_raw=True), self._hot_in_log
            )
        )

    @cached_property
    def staged_assets(self) -> DataFrame:
        return staging.stage_assets(self.raw_assets)

    @cached_property
    def staged_events(self) -> DataFrame:
        return staging.stage_events(self.raw_events)

    @cached_property
    def dimension(self) -> DataFrame:
        return curated.dim_asset(self.staged_assets)

    @cached_property
    def fact(self) -> DataFrame:
        return curated.fact_failure(self.staged_events, self.dimension)

    @cached_property
    def curated_breaks(self) -> DataFrame:
        return reliable_breaks(self.fact)

    @cached_property
    def curated_panel(self) -> DataFrame:
        return panel.feature_panel(
            self.dimension, self.curated_breaks, self.timeline, check_keys=False
        )
