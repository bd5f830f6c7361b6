"""Queries for the rule-based risk score, a points system that can be verified by hand."""

from pyspark.sql import DataFrame, SparkSession

from mainstay.operators.rule_score import rule_scores
from mainstay.plans.network import Network
from mainstay.plans.warehouse import publish_rule_backtest, publish_rule_scores
from mainstay.queries.defaults import scratch_warehouse


def rule_based_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the score, top three reasons and within-year rank for each pipe-year."""
    return publish_rule_scores(
        Network.open(spark, data_dir).panel, scratch_warehouse(spark)
    )


def rule_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yearly recall: the share of pipes with a break that the score ranked in the top 5% and 10%."""
    return publish_rule_backtest(
        rule_scores(Network.open(spark, data_dir).panel), scratch_warehouse(spark)
    )
