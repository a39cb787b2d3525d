"""Identity resolution for customer IDs linked by shared phones and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.sql import named
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.relations import skewed_join
from tillhouse.sources.scratch import materialize


def link_identities(order_versions_df: DataFrame) -> DataFrame:
    """Group customer IDs from order versions into connected components of shared phones and accounts.

    Each group is identified by its minimum customer ID. A placeholder phone can link a large share of
    customers into one group, so members are counted rather than collected into a list.
    """
    identifiers_df = materialize(
        order_versions_df.filter("phone_hash IS NOT NULL OR account_id IS NOT NULL")
        .select(
            "customer_id",
            *named(phone="concat('p', phone_hash)", account="concat('a', account_id)"),
        )
        .distinct()
    )
    components_df = connected_components(
        identifiers_df.selectExpr("phone AS a", "account AS b")
    )
    # The customer ID is derived from the phone if present, otherwise from the account.
    nodes_df = (
        identifiers_df.selectExpr(
            "stack(2, phone, customer_id, account, IF(phone IS NULL, customer_id, NULL)) AS (node, owner)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(*named(customer_id="max(owner)"))
    )
    labelled_df = nodes_df.join(components_df, "node", "left")
    members_df = materialize(
        labelled_df.select(
            "node", "customer_id", *named(component="coalesce(component, node)")
        )
    )
    agg_exprs = {
        "group_id": "min(customer_id)",
        "group_customers": "count(DISTINCT customer_id)",
        "group_phones": "count_if(startswith(node, 'p'))",
        "group_accounts": "count_if(startswith(node, 'a'))",
    }
    groups_df = materialize(members_df.groupBy("component").agg(*named(**agg_exprs)))
    customers_df = (
        members_df.filter("customer_id IS NOT NULL")
        .select("customer_id", "component")
        .distinct()
    )
    return skewed_join(customers_df, groups_df, ["component"]).select(
        "customer_id", *agg_exprs
    )
