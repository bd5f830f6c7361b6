"""Store one repair priority list per scoring date and track changes between consecutive lists."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from mainstay.functions.sql import case_when, literal, literal_list
from mainstay.operators.frames import aggregate
from mainstay.operators.priority import BANDS, PriorityPolicy
from mainstay.plans.outputs import Results
from mainstay.plans.scoring import publish_priorities
from mainstay.schemas import DRIVER_RANKS
from mainstay.sources.storage import committed_folders, read_json
from mainstay.timeline import Timeline

_FOLDER_NAME_FORMAT = "scored-%Y%m%dT%H%M%S.%f"
_COMPARISON_COLUMNS = ("risk_12m", "priority_rank", "priority_band")


@dataclass(frozen=True)
class PriorityHistory:
    """A folder of priority lists, one per scoring date, built from standardised assets and their reliable breaks."""

    assets: DataFrame
    breaks: DataFrame
    folder: str
    timeline: Timeline = Timeline()

    def _path(self, scoring_date: datetime) -> str:
        return f"{self.folder}/{scoring_date:{_FOLDER_NAME_FORMAT}}"

    def _latest_before(self, scoring_date: datetime) -> datetime | None:
        """Return the latest earlier scoring date with a completed run, or None if there is none."""
        spark = self.assets.sparkSession
        folder_names = committed_folders(
            spark, f"{self.folder}/scored-", marker="manifest.json"
        )
        dates = sorted(
            (datetime.strptime(name, _FOLDER_NAME_FORMAT) for name in folder_names),
            reverse=True,
        )
        earlier_dates = (date for date in dates if date < scoring_date)
        manifests = (
            (date, read_json(spark, f"{self._path(date)}/manifest.json"))
            for date in earlier_dates
        )
        return next(
            (date for date, manifest in manifests if manifest["status"] == "complete"),
            None,
        )

    def add(
        self,
        bundle_path: str,
        scoring_date: datetime | None = None,
        policy: PriorityPolicy = PriorityPolicy(),
        drivers: int = len(DRIVER_RANKS),
    ) -> DataFrame:
        """Publish or overwrite the list for a scoring date, and compare each pipe with the previous stored list.

        In the result, `band_change` is new, raised, lowered or unchanged. `new_breaks` counts breaks from the previous
        date (inclusive) to this one (exclusive). With no previous list, every pipe is new and `new_breaks` is 0.
        """
        date = self.timeline.scoring_date(scoring_date)
        settings = (self.timeline, date, policy, drivers)
        results = publish_priorities(
            self.assets, self.breaks, bundle_path, self._path(date), *settings
        )
        current_df = results.table("priorities")
        prev_date = self._latest_before(date)
        prev_df = (
            Results.open(results.spark, self._path(prev_date)).table("priorities")
            if prev_date
            else current_df.limit(0)
        )
        prev_values_df = prev_df.selectExpr(
            "asset_id", *(f"{name} AS previous_{name}" for name in _COMPARISON_COLUMNS)
        )
        new_breaks_df = self.breaks.filter(
            f"incident_date >= {literal(prev_date or date)} AND incident_date < {literal(date)}"
        )
        break_counts_df = aggregate(new_breaks_df, ["asset_id"], n="count(*)")
        band_position_sql = f"array_position(array({literal_list(band.name for band in BANDS)}), {{}}priority_band)".format
        change_conditions = {
            "new": "previous_priority_band IS NULL",
            "raised": f"{band_position_sql('')} < {band_position_sql('previous_')}",
            "lowered": f"{band_position_sql('')} > {band_position_sql('previous_')}",
        }
        joined_df = current_df.join(prev_values_df, "asset_id", "left").join(
            break_counts_df, "asset_id", "left"
        )
        return joined_df.selectExpr(
            "asset_id",
            *(
                prefix + name
                for name in _COMPARISON_COLUMNS
                for prefix in ("previous_", "")
            ),
            f"{case_when(change_conditions, 'unchanged')} AS band_change",
            "coalesce(n, 0) AS new_breaks",
        )
