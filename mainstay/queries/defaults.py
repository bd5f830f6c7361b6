"""Default settings shared by the predefined queries."""

import uuid
from datetime import datetime

from pyspark.sql import SparkSession

from mainstay.models.growing import BoostingSettings
from mainstay.plans.warehouse import Warehouse
from mainstay.sources.storage import scratch_folder

REPORT_TIME = datetime(2026, 9, 30, 18)
# Compared with the job default, this learning rate needs 1/20 of the rounds at about 1% higher validation loss.
QUERY_BOOSTING = BoostingSettings(learning_rate=0.7)
# A model update starts near its optimum, so it uses a lower learning rate and reaches its best iteration early.
UPDATE_BOOSTING = BoostingSettings(learning_rate=0.4, patience=15)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse isolated to this run. In a persistent metastore, its `scratch_*` databases can be dropped."""
    return Warehouse(
        spark, scratch_folder(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:12]}_"
    )
