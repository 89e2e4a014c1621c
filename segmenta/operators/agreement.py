"""Agreement between clusters and known roles.

Every role is paired with a cluster (by hand, or the cluster holding most of the role's
rows, lower id on ties). Recall is the share of the role's rows inside its paired
cluster; precision is the share of the paired cluster's rows that belong to the role.
All inputs are aggregated tables (roles x clusters x labels), so the joins here are
between small tables whose size is bounded by the taxonomy, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def role_cluster_counts(rows: DataFrame, role: str = "role_group", cluster: str = "prediction") -> DataFrame:
    """(role, cluster, n): rows of each role in each cluster, rows without a role left out."""
    return rows.where(F.col(role).isNotNull()).groupBy(role, cluster).agg(F.count(F.lit(1)).alias("n"))


def majority_pairing(counts: DataFrame, role: str = "role_group", cluster: str = "prediction") -> DataFrame:
    """(role, cluster): each role's cluster with the most rows, the lower cluster id on ties."""
    best = F.max_by(F.col(cluster), F.struct(F.col("n"), -F.col(cluster)))
    return counts.groupBy(role).agg(best.alias("cluster"))


def match_cluster_counts(distribution: DataFrame, contingency: DataFrame, pairing: DataFrame,
                         role: str = "role_group", label: str = "position") -> DataFrame:
    """(role, label, total, cluster, matched) for each label of each role.

    ``distribution`` holds (role, label, count) totals, ``contingency`` (prediction, label,
    count) and ``pairing`` (role, cluster). A label absent from its paired cluster matches 0.
    """
    cells = contingency.select(F.col("prediction").alias("cluster"), F.col(label), F.col("count").alias("matched"))
    out = distribution.select(role, label, F.col("count").alias("total")) \
        .join(pairing, role, "left") \
        .join(cells, ["cluster", label], "left")
    return out.select(role, label, "total", F.col("cluster").cast("int"),
                      F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched"))


def agreement(matches: DataFrame, cluster_sizes: DataFrame, role: str = "role_group") -> DataFrame:
    """Per role: matched, role size, paired cluster size, recall and precision (null on a zero divisor)."""
    per_role = matches.groupBy(role).agg(
        F.first("cluster", ignorenulls=True).alias("cluster"),
        F.sum("matched").alias("matched"),
        F.sum("total").alias("role_size"),
    )
    sizes = cluster_sizes.select(F.col("prediction").alias("cluster"), F.col("n").alias("cluster_size"))
    out = per_role.join(sizes, "cluster", "left").fillna(0, ["cluster_size"])
    return out.select(
        role, F.col("cluster").cast("int"), F.col("matched").cast("long"), F.col("role_size").cast("long"),
        F.col("cluster_size").cast("long"),
        F.try_divide(F.col("matched"), F.col("role_size")).cast("double").alias("recall"),
        F.try_divide(F.col("matched"), F.col("cluster_size")).cast("double").alias("precision"),
    )
