"""The model contract: allowed input columns, the target, and the years in each split."""

import hashlib
import json
from dataclasses import asdict, dataclass, field, fields
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from mainstay.errors import ContractError
from mainstay.functions.sql import array, identifier, literal
from mainstay.operators.frames import aggregate, collect_bounded, literal_table
from mainstay.operators.panel import SURVIVAL_COLUMNS
from mainstay.schemas import CATEGORICAL_INPUTS, MODEL_INPUTS, PANEL_KEY, SPLITS, TARGET
from mainstay.timeline import Timeline

# These describe a pipe's current state, so using them as inputs for past years would cause target leakage.
PRESENT_DAY_COLUMNS = ("condition_score", "cleaned")
_FORBIDDEN_INPUTS = (
    *PRESENT_DAY_COLUMNS,
    *SURVIVAL_COLUMNS,
    "label_lower_bound",
    "label_upper_bound",
)
_REQUIRED_CONTRACT_KEYS = ("identifiers", "inputs", "target", "split_years")


@dataclass(frozen=True)
class ModelContract:
    """Column roles and split years for a model, validated on construction.

    The identifiers are `as_of_date`, the pipe id under any name, and then any other key columns. `split` names the
    column holding train, validation or test. Inputs are numeric unless listed in `categorical_inputs`.
    """

    identifiers: tuple[str, ...] = PANEL_KEY
    inputs: tuple[str, ...] = MODEL_INPUTS
    target: str = TARGET
    split_years: dict[str, list[int]] = field(
        default_factory=lambda: Timeline().split_years
    )
    prohibited_inputs: tuple[str, ...] = PRESENT_DAY_COLUMNS
    split: str = "split"
    categorical_inputs: tuple[str, ...] = CATEGORICAL_INPUTS

    def __post_init__(self):
        # Compare names case-insensitively to match Spark's column resolution.
        role_cols = (*self.identifiers, self.target, self.split)
        inputs = {name.lower() for name in self.inputs}
        if "as_of_date" not in self.identifiers or len(self.identifiers) < 2:
            raise ContractError(
                "the identifiers must hold as_of_date and the pipe's id"
            )
        if len({name.lower() for name in role_cols}) < len(role_cols):
            raise ContractError(
                f"identifiers, target and split must be different columns: {list(role_cols)}"
            )
        if not inputs or len(inputs) < len(self.inputs):
            raise ContractError(
                f"inputs are repeated or there are none: {list(self.inputs)}"
            )
        disallowed_cols = (
            *role_cols,
            *self.standard_names.values(),
            *self.prohibited_inputs,
            *_FORBIDDEN_INPUTS,
        )
        if prohibited := sorted(inputs.intersection(map(str.lower, disallowed_cols))):
            raise ContractError(f"prohibited inputs: {prohibited}")
        if set(self.split_years) != set(SPLITS) or not all(self.split_years.values()):
            raise ContractError(
                f"the splits must be {list(SPLITS)}, each with years: {self.split_years}"
            )
        if any(
            max(self.split_years[earlier]) >= min(self.split_years[later])
            for earlier, later in pairwise(SPLITS)
        ):
            raise ContractError(
                f"the splits are not strictly chronological: {self.split_years}"
            )

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> "ModelContract":
        """Deserialize a contract, ignoring extra keys such as descriptive metadata."""
        if missing_keys := [
            name for name in _REQUIRED_CONTRACT_KEYS if name not in data
        ]:
            raise ContractError(f"the contract lacks entries: {missing_keys}")
        names = [
            contract_field.name
            for contract_field in fields(cls)
            if contract_field.name in data
        ]
        return cls(
            **{
                name: tuple(data[name]) if isinstance(data[name], list) else data[name]
                for name in names
            }
        )

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256(
            json.dumps(self.to_json(), sort_keys=True).encode()
        ).hexdigest()

    @property
    def standard_names(self) -> dict[str, str]:
        """Mapping from the pipe id, target and split columns to the standard names the operators expect."""
        pipe_id_col = next(name for name in self.identifiers if name != "as_of_date")
        return {pipe_id_col: "asset_id", self.target: TARGET, self.split: "split"}

    @property
    def numeric_columns(self) -> list[str]:
        return [
            *(name for name in self.inputs if name not in self.categorical_inputs),
            self.target,
        ]

    def require_columns(self, df: DataFrame) -> None:
        """Raise `ContractError` if a required column is missing or a numeric column has a non-numeric type."""
        required_cols = (*self.identifiers, *self.inputs, self.target, self.split)
        if missing_cols := [name for name in required_cols if name not in df.columns]:
            raise ContractError(f"absent columns: {missing_cols}")
        if non_numeric := [
            name
            for name in self.numeric_columns
            if not isinstance(df.schema[name].dataType, NumericType)
        ]:
            raise ContractError(f"columns that are not numeric: {non_numeric}")

    def standardize(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select contract columns and `extra_cols`, with standard names, string categoricals and NaN inputs as null."""
        self.require_columns(df)
        role_cols = (*self.identifiers, self.split, self.target)
        casts = (
            (
                "string({})"
                if name in self.categorical_inputs
                else "nanvl(double({}), NULL)"
            )
            for name in self.inputs
        )
        return df.selectExpr(
            *(
                f"{identifier(name)} AS {identifier(self.standard_names.get(name, name))}"
                for name in role_cols
            ),
            *(
                f"{cast.format(name)} AS {name}"
                for cast, name in zip(casts, map(identifier, self.inputs))
            ),
            *extra_cols,
        )

    def with_own_names(self, df: DataFrame) -> DataFrame:
        """Restore the original names of the columns renamed by `standardize`."""
        original_names = {
            standard: original for original, standard in self.standard_names.items()
        }
        return df.toDF(*(original_names.get(name, name) for name in df.columns))

    def timeline(self, cutoff: datetime) -> Timeline:
        all_years = tuple(
            sorted({year for years in self.split_years.values() for year in years})
        )
        return Timeline(
            all_years,
            cutoff,
            max(self.split_years["train"]),
            max(self.split_years["validation"]),
        )


class SplitValidationResult(NamedTuple):
    split: str
    row_count: int
    positive_count: int
    observed_years: str
    bad_keys: int
    bad_labels: int
    years_match: bool
    both_classes: bool
    passed: bool


_VALIDATION_SCHEMA = (
    "split string, row_count bigint, positive_count bigint, observed_years string, bad_keys bigint, "
    "bad_labels bigint, years_match boolean, both_classes boolean, passed boolean"
)


def _yearly_counts(panel: DataFrame, contract: ModelContract) -> list[dict]:
    """Count rows, labels and rows with duplicate or null keys per year and known split, with one shuffle by key."""
    target = identifier(contract.target)
    predicates = {
        "rows": "true",
        "positives": f"{target} = 1",
        "negatives": f"{target} = 0",
    }
    key_counts_df = aggregate(
        panel,
        list(map(identifier, contract.identifiers)),
        copies="count(*)",
        **{
            f"{split}_{name}": f"count_if(string({identifier(contract.split)}) = {literal(split)} AND {predicate})"
            for split in SPLITS
            for name, predicate in predicates.items()
        },
    )
    is_bad_key = " OR ".join(
        [
            "copies > 1",
            *(f"{identifier(name)} IS NULL" for name in contract.identifiers),
        ]
    )
    per_split = array(
        f"named_struct('split', {literal(split)}, 'bad_keys', sum(IF({is_bad_key}, {split}_rows, 0)), "
        + ", ".join(f"{literal(name)}, sum({split}_{name})" for name in predicates)
        + ")"
        for split in SPLITS
    )
    year_rows = collect_bounded(
        aggregate(
            key_counts_df,
            ["year(as_of_date) AS year"],
            n="sum(copies)",
            splits=per_split,
        ),
        "years",
    )
    counts = [
        {"year": row["year"], **split}
        for row in year_rows
        for split in row["splits"]
        if split["rows"]
    ]
    if unknown_split_count := sum(row["n"] for row in year_rows) - sum(
        entry["rows"] for entry in counts
    ):
        raise ContractError(f"{unknown_split_count} rows are in unknown splits")
    return counts


def _validate_split(
    split: str, counts: list[dict], contract: ModelContract
) -> SplitValidationResult:
    split_counts = [entry for entry in counts if entry["split"] == split]
    row_count, positives, negatives, bad_keys = (
        sum(entry[name] for entry in split_counts)
        for name in ("rows", "positives", "negatives", "bad_keys")
    )
    years = sorted(entry["year"] for entry in split_counts if entry["year"] is not None)
    years_match = set(years) == set(contract.split_years[split])
    both_classes = positives > 0 and negatives > 0
    bad_labels = row_count - positives - negatives
    passed = years_match and both_classes and bad_keys == bad_labels == 0
    observed_years = ",".join(map(str, years))
    return SplitValidationResult(
        split,
        row_count,
        positives,
        observed_years,
        bad_keys,
        bad_labels,
        years_match,
        both_classes,
        passed,
    )


def _validate_splits(
    panel: DataFrame, contract: ModelContract
) -> list[SplitValidationResult]:
    contract.require_columns(panel)
    counts = _yearly_counts(panel, contract)
    return [_validate_split(split, counts, contract) for split in SPLITS]


def validate_panel(panel: DataFrame, contract: ModelContract) -> DataFrame:
    """One verdict per split on its years, keys and labels. Wrong columns and unknown splits are refused."""
    return literal_table(
        panel.sparkSession, _validate_splits(panel, contract), _VALIDATION_SCHEMA
    )


def require_valid_panel(panel: DataFrame, contract: ModelContract) -> dict[str, int]:
    """Return the row count per split, raising `ContractError` if any split fails validation."""
    results = _validate_splits(panel, contract)
    if failures := [result for result in results if not result.passed]:
        raise ContractError(f"the panel breaks the model contract: {failures}")
    return {result.split: result.row_count for result in results}
