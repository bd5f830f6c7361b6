"""Prediction dates, the break log's completeness cutoff and chronological train/validation/test splits."""

from dataclasses import asdict, dataclass, replace
from datetime import datetime

from mainstay.errors import InputError
from mainstay.schemas import SPLITS


@dataclass(frozen=True)
class Timeline:
    """Predictions are made on 1 January of each of `years`; the log is complete strictly before `cutoff`."""

    years: tuple[int, ...] = tuple(range(2015, 2026))
    cutoff: datetime = datetime(2026, 1, 1)
    last_train_year: int = 2021
    last_validation_year: int = 2023

    def __post_init__(self):
        if len(set(self.years)) < len(self.years):
            raise InputError(f"prediction years are repeated: {list(self.years)}")
        if self.last_train_year >= self.last_validation_year:
            raise InputError("the validation years must follow the training years")

    @property
    def landmarks(self) -> list[datetime]:
        """The prediction dates whose 12-month label window ends by the cutoff, in ascending order."""
        complete_years = (
            year for year in self.years if datetime(year + 1, 1, 1) <= self.cutoff
        )
        return [datetime(year, 1, 1) for year in sorted(complete_years)]

    @property
    def validation_start(self) -> datetime:
        return datetime(self.last_train_year + 1, 1, 1)

    @property
    def test_start(self) -> datetime:
        return datetime(self.last_validation_year + 1, 1, 1)

    @property
    def split_years(self) -> dict[str, list[int]]:
        years = [landmark.year for landmark in self.landmarks]
        return {
            split: [year for year in years if self.split_of(year) == split]
            for split in SPLITS
        }

    def only(self, *splits: str) -> "Timeline":
        """Return a copy of the timeline restricted to the years in the given splits."""
        return replace(
            self,
            years=tuple(year for year in self.years if self.split_of(year) in splits),
        )

    def split_of(self, year: int) -> str:
        return SPLITS[
            (year > self.last_train_year) + (year > self.last_validation_year)
        ]

    def split_sql(self, date_column: str) -> str:
        """Build a Spark SQL expression that maps a date column to its split name."""
        return (
            f"CASE WHEN year({date_column}) <= {self.last_train_year} THEN 'train' "
            f"WHEN year({date_column}) <= {self.last_validation_year} THEN 'validation' ELSE 'test' END"
        )

    def scoring_date(self, requested: datetime | None = None) -> datetime:
        """Return the requested date or the cutoff. Reject dates past the cutoff, as histories would be incomplete."""
        if requested is not None and requested > self.cutoff:
            raise InputError(
                f"scoring date {requested} is after the cutoff {self.cutoff}"
            )
        return requested or self.cutoff

    def to_json(self) -> dict:
        return {
            **asdict(self),
            "years": list(self.years),
            "cutoff": self.cutoff.isoformat(),
        }

    @classmethod
    def from_json(cls, data: dict) -> "Timeline":
        parsed_fields = {
            "years": tuple(data["years"]),
            "cutoff": datetime.fromisoformat(data["cutoff"]),
        }
        return cls(**(data | parsed_fields))
