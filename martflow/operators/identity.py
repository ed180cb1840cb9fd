"""Customer identity groups: customer keys that belong together because they
share a contact number or national id, directly or through other customers.

The graph links customer keys to identifiers, so no pairs of keys are ever
emitted, even when thousands of keys share one number. Groups are its connected
components, found in a logarithmic number of rounds however long the chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.components import connected_components
from martflow.session import staged


def digits_only(c: str) -> F.Column:
    """The value's digits; NULL when it has none."""
    d = F.regexp_replace(F.col(c), r"[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def identity_links(customers: DataFrame, fields=("contact_no", "nid")) -> DataFrame:
    """Distinct (customer_key, identifier) edges; identifiers are the digits
    of each field, prefixed by the field so a phone never meets an id."""
    rows = customers.where(F.col("customer_key").isNotNull())
    parts = [
        rows.select("customer_key", F.concat(F.lit(f"{field}:"), digits_only(field)).alias("ident"))
        for field in fields
    ]
    edges = parts[0]
    for part in parts[1:]:
        edges = edges.unionByName(part)
    return edges.where(F.col("ident").isNotNull()).distinct()


def connected_groups(customers: DataFrame) -> DataFrame:
    """One row per distinct non-NULL customer_key: ``group_key`` (smallest key
    of its component) and ``group_size`` (distinct keys in it)."""
    # Keys sort before identifiers, so the smallest node of a component is a key.
    linked = connected_components(
        identity_links(customers).select(
            F.concat(F.lit("0"), "customer_key").alias("key_node"),
            F.concat(F.lit("1"), "ident").alias("ident_node"),
        ),
        "key_node",
        "ident_node",
    )
    groups = linked.where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("customer_key"), F.expr("substring(component, 2)").alias("group_key")
    )
    keys = customers.where(F.col("customer_key").isNotNull()).select("customer_key").distinct()
    labels = staged(
        keys.join(groups, "customer_key", "left").select(
            "customer_key", F.coalesce("group_key", "customer_key").alias("group_key")
        ),
        "identity-groups",
    )
    sizes = staged(labels.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size")), "identity-sizes")
    return labels.join(sizes, "group_key").select("customer_key", "group_key", "group_size")
