"""The typed users table, declared first and then loaded from both regional CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions.parse import month_name_date
from cardlake.plans.star import DUPLICATE_KEY, NULL_KEY
from cardlake.sources.csv import read_csv_columns
from cardlake.storage import TableStore

USERS = T.StructType([T.StructField(name, kind) for name, kind in {
    "user_id": T.LongType(), "name": T.StringType(), "surname": T.StringType(), "phone": T.StringType(), "email": T.StringType(),
    "birth_date": T.DateType(), "country": T.StringType(), "city": T.StringType(), "postal_code": T.StringType(),
    "address": T.StringType(), "region": T.StringType()}.items()])
#: Fields of a delivered file in their order; those with an @ only serve to derive a column.
FIELDS = ["@id", "name", "surname", "phone", "email", "@birth_date", "country", "city", "postal_code", "address"]


def load_rows(store: TableStore, table: str, key: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to a declared table and return those that its key rejects, with the reason.

    Columns go by name and must have the declared types; missing ones are NULL.  A
    row is rejected if its key is NULL, is in the table already, or has been given to
    another row of this load, of which the first in the order of all columns stays.
    The rejected rows are added to the stored table ``<table>_rejected``.
    """
    target = store.read(table)
    declared = {f.name: f.dataType for f in target.schema.fields}
    unlike = {f.name for f in rows.schema.fields if declared.get(f.name) != f.dataType}
    if unlike:
        raise TypeError(f"columns that {table} doesn't have with this type: {', '.join(sorted(unlike))}")
    rows = rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in declared.items()))
    order = Window.partitionBy(key).orderBy(*(F.col(c) for c in declared if c != key))
    known = target.select(key, F.lit(True).alias("_known"))
    reason = (F.when(F.col(key).isNull(), NULL_KEY).when(F.col("_known") | (F.col("_place") > 1), DUPLICATE_KEY))
    checked = rows.withColumn("_place", F.row_number().over(order)).join(known, key, "left").withColumn("reason", reason)
    checked = store.replace(checked.select(*declared, "reason"), f"{table}_checked")
    store.append(checked.where("reason IS NULL").drop("reason"), table)
    rejected = checked.where("reason IS NOT NULL")
    store.append(rejected, f"{table}_rejected")
    return rejected


def load_users_table(store: TableStore, american: str, european: str) -> DataFrame:
    """Declare the table ``users``, load the American and then the European file, and return it."""
    store.declare("users", USERS)
    store.declare("users_rejected", T.StructType([*USERS.fields, T.StructField("reason", T.StringType())]))
    for path, region in ((american, "America"), (european, "Europe")):
        derive = {"user_id": lambda: F.col("@id").try_cast("bigint"), "birth_date": lambda: month_name_date("@birth_date"),
                  "region": lambda region=region: F.lit(region)}
        load_rows(store, "users", "user_id", read_csv_columns(store.spark, path, FIELDS, derive=derive))
    return store.read("users")
