"""One master record per person, merged from all of the person's user records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.money import money_sum
from cardlake.functions.parse import month_name_date
from cardlake.plans.identity import user_identity_groups
from cardlake.session import materialize


def _first(*values: str, filled: str | None = None) -> Column:
    """Aggregate: ``values`` of the first record in which ``filled`` is there; NULL if none has it.

    Records are in the order of user_id, then American before European.
    """
    record = F.struct("user_id", "origin", *values)
    return F.min(record if filled is None else F.when(F.col(filled).isNotNull(), record))


def customer_master(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Persons with their records' number and best values, purchases and total spend.

    Name and surname come from the first record, phone, email and birth date each
    from the first that has one, and the four address fields together from the first
    with an address.  A purchase counts once, whichever of the person's ids it has.
    """
    persons = materialize(user_identity_groups(users).select("user_id", "group_id").distinct(), "customer-ids")
    records = users.withColumn("birth_date", month_name_date("birth_date")).join(persons, "user_id")
    place = ["country", "city", "postal_code", "address"]
    merged = records.groupBy(F.col("group_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("records"), _first("name", "surname").alias("names"),
        *(_first(c, filled=c).getField(c).alias(c) for c in ("phone", "email", "birth_date")), _first(*place, filled="address").alias("place"))
    spent = facts.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"), money_sum("amount").alias("spent"))
    spent = (spent.join(persons, "user_id").groupBy(F.col("group_id").alias("customer_id"))
             .agg(F.sum("purchases").alias("purchases"), F.sum("spent").alias("spent")))
    return merged.join(spent, "customer_id", "left").select(
        "customer_id", "records", "names.name", "names.surname", "phone", "email", "birth_date", *(f"place.{c}" for c in place),
        F.coalesce("purchases", F.lit(0)).alias("purchases"), F.coalesce(F.col("spent").cast("double"), F.lit(0.0)).alias("total_spent"))
