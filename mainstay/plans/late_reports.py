"""A persisted feature panel, recomputed incrementally for the pipes affected by late-arriving break reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from mainstay.functions import cells
from mainstay.functions.sql import literal
from mainstay.operators.compare import diff_by_key
from mainstay.operators.frames import run_concurrently
from mainstay.operators.joins import filter_by_values
from mainstay.operators.matching import reliable_breaks
from mainstay.operators.panel import feature_panel
from mainstay.plans.break_log import open_break_log, upsert_breaks
from mainstay.schemas import (
    PANEL_COLUMNS,
    PANEL_KEY,
    RECORD_NUMBER,
    TABLE_SCHEMAS,
    TARGET,
)
from mainstay.sources.buckets import DEFAULT_BUCKETS, BucketedTable
from mainstay.sources.storage import (
    checkpoint,
    pin_settings,
    read_job_state,
    write_json,
)
from mainstay.timeline import Timeline

RESTATED_COLUMNS = (
    "past_break_count",
    "breaks_last_3y",
    "years_since_last_break",
    TARGET,
)


def entered_since(start_time: datetime) -> str:
    """Build a SQL predicate for raw breaks whose status was updated at or after `start_time`. False for null dates."""
    return f"(({cells.parse_timestamp('status_updated_date')} >= {literal(start_time)}) IS TRUE)"


class PanelStore:
    """Stores a feature panel together with the fixed register and the break log it was built from.

    The log is always written first, and the panel tracks the last log revision it applied. If a run fails between the
    two writes, the next refresh applies the pending changes.
    """

    def __init__(
        self,
        assets: DataFrame,
        folder: str,
        timeline: Timeline = Timeline(),
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = assets.sparkSession
        self.assets = assets
        self.timeline = timeline
        self._note = f"{folder}/panel.json"
        pin_settings(self.spark, folder, timeline.to_json() | {"buckets": buckets})

        def open_bucketed_table(
            name: str, schema: str, keys: Sequence[str]
        ) -> BucketedTable:
            return BucketedTable(
                self.spark,
                f"{folder}/{name}",
                schema,
                keys,
                "asset_id",
                buckets,
                ["asset_id"],
            )

        self.register = open_bucketed_table(
            "register", ", ".join(map(" ".join, assets.dtypes)), [RECORD_NUMBER]
        )
        self.panel = open_bucketed_table(
            "feature_panel", TABLE_SCHEMAS["feature_panel"], PANEL_KEY
        )
        self.log = open_break_log(self.spark, folder, buckets)

    def initialize(self, raw_events: DataFrame) -> None:
        """Run the initial load of the standardised register, break log and panel, unless already loaded."""
        if self.panel.is_loaded:
            return
        if not self.register.is_loaded:
            self.register.upsert(self.assets)
        upsert_breaks(raw_events, self.register.read(), self.log, revision=0)
        breaks = reliable_breaks(self.log.read())
        self.panel.upsert(
            feature_panel(self.register.read(), breaks, self.timeline, check_keys=False)
        )

    def refresh(self, late_events: DataFrame) -> DataFrame:
        """Ingest raw records, upsert the pipe-years they change, and return those rows with old and new values."""
        revision = read_job_state(self.spark, self._note).get("revision", 0) + 1
        register = self.register.read()
        upsert_breaks(late_events, register, self.log, revision)
        log_df = self.log.read()
        changed_events = log_df.filter(
            f"revision >= {revision} AND (reliable_event OR withdrawn)"
        )
        affected_asset_ids = checkpoint(
            changed_events.select("related_asset_id").distinct()
        )
        pipes, events, old_panel = run_concurrently(
            self.spark,
            lambda: filter_by_values(register, "asset_id", affected_asset_ids),
            lambda: filter_by_values(log_df, "related_asset_id", affected_asset_ids),
            lambda: filter_by_values(
                self.panel.read(), "asset_id", affected_asset_ids, "as_of_date"
            ),
        )
        versions = {
            "old": old_panel,
            "new": feature_panel(
                pipes, reliable_breaks(events), self.timeline, check_keys=False
            ),
        }
        diff_df = checkpoint(diff_by_key(versions, PANEL_KEY, tolerance=0.0))
        new_value_exprs = (
            name if name in PANEL_KEY else f"new_{name} AS {name}"
            for name in PANEL_COLUMNS
        )
        self.panel.upsert(diff_df.selectExpr(*new_value_exprs))
        write_json(self.spark, self._note, {"revision": revision})
        return diff_df.select(
            *PANEL_KEY,
            *(f"{version}_{name}" for name in RESTATED_COLUMNS for version in versions),
        )
