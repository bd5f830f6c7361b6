"""Look up a single pipe's records in the output tables.

The tables are sorted by asset ID within each file and have Bloom filters on that column. A lookup therefore skips row
groups that do not contain the pipe and reads about one page from each of the rest, regardless of network size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainstay.plans.outputs import Results


def pipe_breaks(dataset: Results, asset_id: str) -> DataFrame:
    """Return all break records that reference the pipe, including unreliable ones, newest first."""
    breaks_df = dataset.table("breaks").filter(F.col("related_asset_id") == asset_id)
    return breaks_df.orderBy(F.desc("incident_date"), "source_object_id")


def pipe_years(dataset: Results, asset_id: str) -> DataFrame:
    """Return the pipe's feature panel rows, oldest first."""
    return (
        dataset.table("feature_panel")
        .filter(F.col("asset_id") == asset_id)
        .orderBy("as_of_date")
    )


def pipe_profile(results: Results, asset_id: str) -> DataFrame:
    """Return the pipe's priority list row (rank, action, risks and drivers), or no rows if it was not scored."""
    return results.table("priorities").filter(F.col("asset_id") == asset_id)
