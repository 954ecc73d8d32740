"""Grouping user records that belong to one person.

Two users_combined records are linked when they share a user_id, or when
both have an email and the emails are equal after trimming spaces and
ignoring case.  Groups are the connected sets under these links; each gets
the smallest user_id among its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.components import connected_components


def user_identity_groups(users: DataFrame) -> DataFrame:
    """(user_id, origin, group_id) for every record, over links of any length."""
    records = users.select("user_id", "origin", F.lower(F.trim("email")).alias("email_key"))
    by_email = records.where("email_key IS NOT NULL")
    first = by_email.groupBy("email_key").agg(F.min("user_id").alias("b"))
    links = by_email.join(first, "email_key").select(F.col("user_id").alias("a"), "b")
    groups = connected_components(links).withColumnRenamed("node", "user_id")
    return (records.join(groups, "user_id", "left")
            .select("user_id", "origin", F.coalesce("component", "user_id").alias("group_id")))
