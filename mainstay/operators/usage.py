"""Cost and health reports over the data platform's usage logs. Credits are summed as exact decimals."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from mainstay.functions.sql import literal, explode_records
from mainstay.operators.frames import aggregate, derive

DAILY_CREDIT_LIMIT = 5
WAREHOUSE_QUOTA = 40
MONTHLY_ACCOUNT_LIMIT = 60
MONTHLY_WAREHOUSE_LIMIT = 40
# Maps each quota threshold (percent) to the action the platform takes when a warehouse reaches it.
QUOTA_TRIGGERS = {50: "NOTIFY", 75: "NOTIFY", 80: "SUSPEND", 95: "SUSPEND_IMMEDIATE"}
CREDITS_TYPE = "DECIMAL(28, 9)"


@dataclass(frozen=True)
class UsageView:
    """A report over one usage log, defined in SQL so that it can also be published as a catalog view."""

    name: str
    log: str
    sql: str

    def definition(self, table: str, now: datetime | None) -> str:
        """Render the query over `table` as of `now`, or as of execution time if `now` is None."""
        now_expr = literal(now) if now else "localtimestamp()"
        month_ago = f"date_sub(CAST({now_expr} AS DATE), 30)"
        week_ago = f"{now_expr} - INTERVAL 7 DAYS"
        return self.sql.format(
            log=table,
            today=f"CAST({now_expr} AS DATE)",
            month_ago=month_ago,
            week_ago=week_ago,
        )

    def over(self, log_df: DataFrame, now: datetime | None = None) -> DataFrame:
        return log_df.sparkSession.sql(self.definition("{log}", now), log=log_df)


WAREHOUSE_CREDITS_DAILY = UsageView(
    "warehouse_credits_daily",
    "warehouse_metering",
    """
    SELECT CAST(start_time AS DATE) AS usage_date,
           warehouse_name,
           CAST(sum(credits_used_compute) AS DECIMAL(20, 4)) AS compute_credits,
           CAST(sum(credits_used_cloud_services) AS DECIMAL(20, 4)) AS cloud_services_credits,
           CAST(sum(credits_used) AS DECIMAL(20, 4)) AS total_credits
    FROM {log}
    WHERE start_time >= CAST({month_ago} AS TIMESTAMP_NTZ)
    GROUP BY ALL
    """,
)

SERVICE_CREDITS_DAILY = UsageView(
    "service_credits_daily",
    "service_metering",
    """
    SELECT usage_date,
           service_type,
           CAST(sum(credits_used) AS DECIMAL(20, 4)) AS credits_used,
           CAST(sum(credits_billed) AS DECIMAL(20, 4)) AS credits_billed
    FROM {log}
    WHERE usage_date >= {month_ago}
    GROUP BY ALL
    """,
)

CREDITS_BY_TAG = UsageView(
    "credits_by_tag",
    "query_attribution",
    """
    SELECT CAST(start_time AS DATE) AS usage_date,
           IF(query_tag <> '', query_tag, 'untagged') AS query_tag,
           warehouse_name,
           count(*) AS queries,
           CAST(sum(credits_attributed_compute) AS DECIMAL(22, 6)) AS credits_attributed
    FROM {log}
    WHERE start_time >= CAST({month_ago} AS TIMESTAMP_NTZ)
    GROUP BY ALL
    """,
)

SLOWEST_QUERIES = UsageView(
    "slowest_queries",
    "query_history",
    """
    SELECT query_id, user_name, role_name, warehouse_name, query_tag,
           left(query_text, 200) AS query_preview,
           CAST(total_elapsed_time * 0.001 AS DECIMAL(20, 1)) AS elapsed_s,
           CAST(CAST(bytes_scanned AS DECIMAL(38, 18)) / 1073741824 AS DECIMAL(20, 3)) AS gb_scanned,
           start_time
    FROM {log}
    WHERE warehouse_name IS NOT NULL AND start_time >= {week_ago}
    ORDER BY total_elapsed_time DESC NULLS LAST, query_id
    LIMIT 50
    """,
)

TASK_FAILURES = UsageView(
    "task_failures",
    "task_history",
    """
    SELECT database_name, schema_name, task_name, task_state, error_message, scheduled_time, completed_time
    FROM {log}
    WHERE task_state = 'FAILED' AND scheduled_time >= {week_ago}
    """,
)

CREDIT_SUMMARY = UsageView(
    "credit_summary",
    "service_metering",
    """
    SELECT CAST(sum(credits_used) AS DECIMAL(20, 2)) AS credits_used_30d,
           CAST(sum(IF(service_type = 'AI_SERVICES', credits_used, 0)) AS DECIMAL(20, 2)) AS ai_credits_30d,
           CAST(sum(IF(usage_date = {today}, credits_used, 0)) AS DECIMAL(20, 2)) AS credits_today
    FROM {log}
    WHERE usage_date >= {month_ago}
    """,
)

VIEWS = (
    WAREHOUSE_CREDITS_DAILY,
    SERVICE_CREDITS_DAILY,
    CREDITS_BY_TAG,
    SLOWEST_QUERIES,
    TASK_FAILURES,
    CREDIT_SUMMARY,
)


def daily_spend(metering: DataFrame) -> DataFrame:
    """Sum credits per warehouse and day, skipping null warehouses and credits. Supports batch and streaming input."""
    valid_df = metering.filter(
        "warehouse_name IS NOT NULL AND credits_used IS NOT NULL"
    )
    group_keys = ["warehouse_name", "CAST(start_time AS DATE) AS usage_date"]
    return aggregate(
        valid_df, group_keys, credits_used=f"CAST(sum(credits_used) AS {CREDITS_TYPE})"
    )


def daily_spend_alerts(
    metering: DataFrame, limit: float = DAILY_CREDIT_LIMIT
) -> DataFrame:
    """Return the daily warehouse totals that exceed the credit limit."""
    return daily_spend(metering).filter(f"credits_used > {limit}")


def quota_status(metering: DataFrame, quota: float = WAREHOUSE_QUOTA) -> DataFrame:
    """Return when each warehouse's cumulative spend first reached each threshold of a quota that never resets.

    The running sum is computed within each day and then across daily totals, so no task holds a warehouse's full history.
    """
    spend_by_timestamp = aggregate(
        metering.filter("warehouse_name IS NOT NULL"),
        ["warehouse_name", "CAST(start_time AS DATE) AS day", "start_time"],
        spent="sum(coalesce(credits_used, 0))",
    )
    prior_spend = aggregate(
        spend_by_timestamp, ["warehouse_name", "day"], spent="sum(spent)"
    ).selectExpr(
        "warehouse_name",
        "day",
        f"CAST(sum(spent) OVER (PARTITION BY warehouse_name ORDER BY day "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {CREDITS_TYPE}) AS carried",
    )
    intraday_sum = f"CAST(sum(spent) OVER (PARTITION BY warehouse_name, day ORDER BY start_time) AS {CREDITS_TYPE})"
    running_totals = derive(
        spend_by_timestamp.join(prior_spend, ["warehouse_name", "day"]),
        running=f"coalesce(carried, 0) + {intraday_sum}",
    )
    threshold_aggs = {
        f"at_{pct}": f"min(IF(running * 100 >= {quota} * {pct}, struct(start_time, running), NULL))"
        for pct in QUOTA_TRIGGERS
    }
    triggers = (
        {
            "threshold_pct": str(pct),
            "trigger_action": literal(action),
            "reached_at": f"at_{pct}.start_time",
            "credits_at_reach": f"CAST(at_{pct}.running AS {CREDITS_TYPE})",
        }
        for pct, action in QUOTA_TRIGGERS.items()
    )
    warehouse_totals = aggregate(
        running_totals,
        ["warehouse_name"],
        total_credits=f"CAST(sum(spent) AS {CREDITS_TYPE})",
        **threshold_aggs,
    )
    return warehouse_totals.selectExpr(
        "warehouse_name", explode_records(triggers), "total_credits"
    )


def monthly_budget_status(
    metering: DataFrame,
    service_metering: DataFrame,
    account_limit: int = MONTHLY_ACCOUNT_LIMIT,
    warehouse_limit: int = MONTHLY_WAREHOUSE_LIMIT,
) -> DataFrame:
    """Return monthly spend against the account and warehouse budgets, with the first day of any overrun."""
    budget_keys = ["budget_scope", "budget_name", "month_start", "credit_limit"]

    def select_charges(
        log_df: DataFrame, scope: str, name_expr: str, day_expr: str, limit: int
    ) -> DataFrame:
        charges = log_df.selectExpr(
            literal(scope),
            name_expr,
            f"trunc({day_expr}, 'MONTH')",
            str(limit),
            day_expr,
            "credits_used",
        )
        return charges.toDF(*budget_keys, "day", "credits_used").filter(
            "budget_name IS NOT NULL"
        )

    account_charges = select_charges(
        service_metering, "account", "''", "usage_date", account_limit
    )
    warehouse_charges = select_charges(
        metering,
        "warehouse",
        "warehouse_name",
        "CAST(start_time AS DATE)",
        warehouse_limit,
    )
    daily_totals = aggregate(
        account_charges.unionByName(warehouse_charges),
        [*budget_keys, "day"],
        spent="sum(coalesce(credits_used, 0))",
    )
    running_totals = derive(
        daily_totals,
        running=f"sum(spent) OVER (PARTITION BY {', '.join(budget_keys)} ORDER BY day)",
    )
    first_overrun_day = "min(IF(running > credit_limit, day, NULL))"
    return aggregate(
        running_totals,
        budget_keys,
        credits_used=f"CAST(sum(spent) AS {CREDITS_TYPE})",
        exceeded_on=first_overrun_day,
    )
