"""Data-quality jobs over the raw feeds: rules, keys, references, quarantine.

These run before anything is written, so bad deliveries are reported
against the feeds themselves.  ``feeds`` is any object with one DataFrame
attribute per raw feed (see sources.feeds.Feeds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.parse import (EVENT_TIME, PLAIN_DECIMAL, digits_only, event_time, expiry_date,
                                      integer_token, month_name_date, plain_decimal)
from cardlake.operators.integrity import column_rule_violations, key_violations, orphan_keys, union_all
from cardlake.operators.joins import flag_orphans
from cardlake.plans.silver import users_combined
from cardlake.schemas import COLUMN_RULES, PRIMARY_KEYS, RAW
from cardlake.session import materialize

TRANSACTION_COLUMNS = RAW["transactions"].fieldNames()


def check_column_rules(feeds) -> DataFrame:
    return union_all([column_rule_violations(feeds.read(name), name, rules)
                      for name, rules in COLUMN_RULES.items()])


def check_primary_key(feeds) -> DataFrame:
    frames = []
    for name in ("transactions", "companies", "credit_cards", "products", "card_updates"):
        frames.append(key_violations(feeds.read(name), PRIMARY_KEYS[name], name))
    both = feeds.american_users.select("id").unionAll(feeds.european_users.select("id"))
    frames.append(key_violations(both, "id", "users"))
    return union_all(frames)


def _user_ids(feeds) -> DataFrame:
    return feeds.american_users.select("id").unionAll(feeds.european_users.select("id"))


def check_foreign_key(feeds) -> DataFrame:
    tx, cards = feeds.transactions, feeds.credit_cards
    return union_all([
        orphan_keys(tx, "card_id", cards.select("id"), "transactions.card_id"),
        orphan_keys(tx, "business_id", feeds.companies.select("company_id"), "transactions.business_id"),
        orphan_keys(tx, "user_id", _user_ids(feeds), "transactions.user_id"),
        orphan_keys(cards, "user_id", _user_ids(feeds), "credit_cards.user_id"),
    ])


def transactions_quarantine(feeds) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): each raw row lands in exactly one of them.

    Reasons are checked in a fixed order and the first failing one is kept.
    Of identical rows passing every other check, one copy is accepted and
    the others are quarantined as 'duplicate'.  Copies are counted with an
    aggregate (map-side combined) rather than numbered in a window, so a
    row delivered millions of times never lands on one task.
    """
    tx = feeds.transactions
    flagged = flag_orphans(tx, "card_id", feeds.credit_cards, "id", "_no_card")
    flagged = flag_orphans(flagged, "business_id", feeds.companies, "company_id", "_no_company")
    flagged = flag_orphans(flagged, "user_id", _user_ids(feeds), "id", "_no_user")
    ts, amount = F.trim("timestamp"), F.trim("amount")
    reason = (F.when(F.col("timestamp").isNull() | ~ts.rlike(EVENT_TIME)
                     | ts.try_cast("timestamp_ntz").isNull(), "bad_timestamp")
              .when(F.col("amount").isNull() | ~amount.rlike(PLAIN_DECIMAL), "bad_amount")
              .when(~F.coalesce(F.col("declined").isin(0, 1), F.lit(False)), "bad_declined")
              .when(F.col("_no_card"), "unknown_card")
              .when(F.col("_no_company"), "unknown_company")
              .when(F.col("_no_user"), "unknown_user"))
    # Stored once, as both tables are made from it.
    judged = materialize(flagged.select(*TRANSACTION_COLUMNS, reason.alias("reason"))
                         .groupBy(*TRANSACTION_COLUMNS, "reason").agg(F.count(F.lit(1)).alias("_copies")), "judged-transactions")
    accepted = judged.where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)
    rejected = F.col("_copies") - F.when(F.col("reason").isNull(), 1).otherwise(0)
    quarantined = (judged.withColumn("_rejected", rejected.cast("int")).where("_rejected > 0")
                   .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_rejected"))))
                   .select(*TRANSACTION_COLUMNS, F.coalesce("reason", F.lit("duplicate")).alias("reason")))
    return accepted, quarantined


def duplicate_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Ids delivered more than once: raw copies and distinct versions."""
    versions = raw_transactions.groupBy(*raw_transactions.columns).agg(F.count(F.lit(1)).alias("c"))
    return (versions.groupBy("id").agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2))


def _norm_email(c: str):
    return F.lower(F.trim(F.col(c)))


def users_in_both_feeds(american: DataFrame, european: DataFrame) -> DataFrame:
    a = american.select(F.col("id").alias("user_id"), F.col("country").alias("american_country"),
                        F.col("email").alias("a_email"))
    e = european.select(F.col("id").alias("user_id"), F.col("country").alias("european_country"),
                        F.col("email").alias("e_email"))
    same = F.coalesce(_norm_email("a_email") == _norm_email("e_email"), F.lit(False))
    return a.join(e, "user_id").select("user_id", "american_country", "european_country", same.alias("same_email"))


def card_expiry_dates(cards: DataFrame) -> DataFrame:
    return cards.select(F.col("id").alias("card_id"), F.col("expiring_date").alias("expiring_text"),
                        expiry_date("expiring_date").alias("expiry_date"))


def user_birth_dates(american: DataFrame, european: DataFrame) -> DataFrame:
    users = users_combined(american, european)
    return users.select("user_id", "origin", F.col("birth_date").alias("birth_text"),
                        month_name_date("birth_date").alias("birth_date"))


def table_columns(spark, paths: dict[str, str]) -> DataFrame:
    """Columns of each stored feed as Spark reads them: name, position, type.

    Only the Parquet footers are read (schema metadata), never the rows.
    """
    rows = []
    for name, path in paths.items():
        for pos, field in enumerate(spark.read.parquet(path).schema.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


# --- Reference SQL (DuckDB) ------------------------------------------------------------

DUPLICATE_TRANSACTIONS_SQL = """
WITH v AS (SELECT *, COUNT(*) AS c FROM transactions GROUP BY ALL)
SELECT id, CAST(SUM(c) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS versions FROM v
GROUP BY id HAVING SUM(c) >= 2"""

USERS_IN_BOTH_FEEDS_SQL = """
SELECT a.id AS user_id, a.country AS american_country, e.country AS european_country,
       COALESCE(lower(trim(a.email)) = lower(trim(e.email)), false) AS same_email
FROM american_users a JOIN european_users e ON a.id = e.id"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'transactions' AS table_name, CAST(id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM transactions GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'companies', company_id, COUNT(*) FROM companies GROUP BY 2 HAVING company_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'credit_cards', id, COUNT(*) FROM credit_cards GROUP BY 2 HAVING id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'products', CAST(id AS VARCHAR), COUNT(*) FROM products GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'card_updates', CAST(update_id AS VARCHAR), COUNT(*) FROM card_updates GROUP BY update_id
          HAVING update_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'users', CAST(id AS VARCHAR), COUNT(*)
          FROM (SELECT id FROM american_users UNION ALL SELECT id FROM european_users) GROUP BY id
          HAVING id IS NULL OR COUNT(*) > 1"""

CHECK_FOREIGN_KEY_SQL = """
WITH u AS (SELECT id FROM american_users UNION SELECT id FROM european_users)
SELECT 'transactions.card_id' AS relation, card_id AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM transactions
WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM credit_cards WHERE id IS NOT NULL) GROUP BY card_id
UNION ALL
SELECT 'transactions.business_id', business_id, COUNT(*) FROM transactions
WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL)
GROUP BY business_id
UNION ALL
SELECT 'transactions.user_id', CAST(user_id AS VARCHAR), COUNT(*) FROM transactions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'credit_cards.user_id', CAST(user_id AS VARCHAR), COUNT(*) FROM credit_cards
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u WHERE id IS NOT NULL) GROUP BY user_id"""

CARD_EXPIRY_DATES_SQL = """
WITH m AS (SELECT id, expiring_date,
                  regexp_extract(expiring_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$', ['m', 'd', 'y']) AS p
           FROM credit_cards)
SELECT id AS card_id, expiring_date AS expiring_text,
       CASE WHEN p.m <> '' THEN TRY_CAST(printf('%04d-%02d-%02d',
            CASE WHEN CAST(p.y AS INTEGER) < 70 THEN 2000 ELSE 1900 END + CAST(p.y AS INTEGER),
            CAST(p.m AS INTEGER), CAST(p.d AS INTEGER)) AS DATE) END AS expiry_date
FROM m"""

USER_BIRTH_DATES_SQL = """
WITH u AS (SELECT id, birth_date, 'American' AS origin FROM american_users UNION ALL
           SELECT id, birth_date, 'European' FROM european_users)
SELECT id AS user_id, origin, birth_date AS birth_text,
       CASE WHEN regexp_full_match(birth_date,
                 '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
            THEN CAST(try_strptime(birth_date, '%b %d, %Y') AS DATE) END AS birth_date
FROM u"""


def _column_rules_sql() -> str:
    parts = []
    for table, rules in COLUMN_RULES.items():
        for column, required, max_length in rules:
            if required:
                parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS rule, "
                             f"COUNT(*) FILTER (WHERE {column} IS NULL) AS violations FROM {table}")
            if max_length is not None and RAW[table][column].dataType.typeName() == "string":
                parts.append(f"SELECT '{table}', '{column}', 'max_length', "
                             f"COUNT(*) FILTER (WHERE length({column}) > {max_length}) FROM {table}")
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE violations > 0"


# Built from the declared rules above: one count per (table, column, rule).
CHECK_COLUMN_RULES_SQL = _column_rules_sql()


def _parsers():
    def any_junk_token(c):
        return F.exists(F.split(F.col(c), ","), lambda t: integer_token(t).isNull())

    return {
        "transactions": {
            "timestamp": lambda c: event_time(c).isNull(),
            "amount": lambda c: plain_decimal(c).isNull(),
            "lat": lambda c: plain_decimal(c).isNull(),
            "longitude": lambda c: plain_decimal(c).isNull(),
            "product_ids": any_junk_token,
        },
        "products": {
            "price": lambda c: plain_decimal(c).isNull(),
            "warehouse_id": lambda c: digits_only(c).isNull(),
        },
        "credit_cards": {"expiring_date": lambda c: expiry_date(c).isNull()},
        "american_users": {"birth_date": lambda c: month_name_date(c).isNull()},
        "european_users": {"birth_date": lambda c: month_name_date(c).isNull()},
    }


def feed_parse_profile(feeds) -> DataFrame:
    """Per feed and text column: delivered values and how many fail to parse.

    A value fails when it is present but its parser (the one the silver and
    star jobs use) yields nothing: timestamps, amounts and coordinates that
    are not plain numbers or times, product lists with a junk token, prices
    with symbols or commas, warehouse codes without digits, impossible expiry
    dates and birth dates in another format.  One aggregate pass per feed.
    """
    frames = []
    for table, columns in _parsers().items():
        df = feeds.read(table)
        aggs = []
        for i, (column, fails) in enumerate(columns.items()):
            aggs += [F.count(column).alias(f"d{i}"),
                     F.count(F.when(F.col(column).isNotNull() & fails(column), 1)).alias(f"u{i}")]
        counts = df.agg(*aggs)
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.col(f"d{i}").alias("delivered"), F.col(f"u{i}").alias("unparsable"))
            for i, column in enumerate(columns)])).alias("p")).select("p.*"))
    out = union_all(frames)
    return out.withColumn("unparsable_share",
                          F.when(F.col("delivered") > 0, F.col("unparsable") / F.col("delivered")))
