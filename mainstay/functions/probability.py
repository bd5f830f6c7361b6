"""SQL expressions for probabilities and log-odds."""

from mainstay.functions.sql import literal


def clip(value: str, low: float, high: float) -> str:
    """Clip a value to the range [low, high]. Null becomes `low`, so fill nulls first."""
    return f"least(greatest({value}, {literal(low)}), {literal(high)})"


def logit(probability: str) -> str:
    return f"ln({probability} / (1D - {probability}))"


def sigmoid(log_odds: str) -> str:
    return f"(1D / (1D + exp(-({log_odds}))))"
