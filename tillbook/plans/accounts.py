"""Link customer accounts through shared email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import CHURN_DAYS
from tillbook.functions.money import total
from tillbook.operators.components import shared_key_components
from tillbook.operators.joins import lookup
from tillbook.plans.churn import churn_flags_with_spend
from tillbook.plans.cleaning import filter_with_customer_id


def linked_accounts(customer_versions: DataFrame) -> DataFrame:
    """Return each customer ID with the ``group_id`` and ``group_size`` of its connected component.

    All standardised versions are used, including superseded ones, but only valid emails link
    accounts. The group ID is the lowest customer ID in the group.
    """
    accounts = filter_with_customer_id(customer_versions)
    valid_emails = accounts.filter("is_valid_email").select("customer_id", "email")
    members = shared_key_components(valid_emails).withColumnRenamed(
        "node", "customer_id"
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(
            lookup(members, groups, ["component"]).drop("component"),
            "customer_id",
            "left",
        )
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
        .fillna({"group_size": 1})
    )


def linked_account_spend(
    groups: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Aggregate spend and churn per group. Churned members of active groups are falsely churned."""
    members = churn_flags_with_spend(orders, customers, churn_days).join(
        groups, "customer_id"
    )
    all_churned = F.bool_and("churned")
    return members.groupBy("group_id", "group_size").agg(
        F.max_by("customer_id", F.struct("signup_date", "row_order")).alias(
            "main_customer_id"
        ),
        total("spend").alias("total_spend"),
        F.max("last_completed_order_date").alias("last_completed_order_date"),
        all_churned.alias("churned"),
        F.when(all_churned, 0)
        .otherwise(F.count_if("churned"))
        .alias("falsely_churned"),
    )
