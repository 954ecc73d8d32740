"""Declared schemas and column rules of the raw feeds and silver tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw feeds as delivered: identifiers, codes and free text stay text.
RAW = {
    "transactions": _struct(
        ("id", S), ("card_id", S), ("business_id", S), ("timestamp", S), ("amount", S),
        ("declined", I), ("product_ids", S), ("user_id", L), ("lat", S), ("longitude", S),
    ),
    "companies": _struct(
        ("company_id", S), ("company_name", S), ("phone", S), ("email", S), ("country", S), ("website", S),
    ),
    "american_users": _struct(
        ("id", L), ("name", S), ("surname", S), ("phone", S), ("email", S), ("birth_date", S),
        ("country", S), ("city", S), ("postal_code", S), ("address", S),
    ),
    "european_users": _struct(
        ("id", L), ("name", S), ("surname", S), ("phone", S), ("email", S), ("birth_date", S),
        ("country", S), ("city", S), ("postal_code", S), ("address", S),
    ),
    "credit_cards": _struct(
        ("id", S), ("user_id", L), ("iban", S), ("pan", S), ("pin", S), ("cvv", S),
        ("track1", S), ("track2", S), ("expiring_date", S),
    ),
    "products": _struct(
        ("id", L), ("product_name", S), ("price", S), ("colour", S), ("weight", T.DecimalType(4, 1)),
        ("warehouse_id", S),
    ),
    "card_updates": _struct(
        ("update_id", L), ("card_id", S), ("iban", S), ("updated_at", T.TimestampNTZType()),
    ),
}

FEEDS = tuple(RAW)

# Primary key column of each feed.
PRIMARY_KEYS = {
    "transactions": "id",
    "companies": "company_id",
    "american_users": "id",
    "european_users": "id",
    "credit_cards": "id",
    "products": "id",
    "card_updates": "update_id",
}

# Declared column rules: (column, required, max length in characters or None).
COLUMN_RULES = {
    "transactions": [
        ("id", True, 40), ("card_id", False, 9), ("business_id", False, 7), ("product_ids", False, 25),
    ],
    "companies": [
        ("company_id", True, 7), ("company_name", False, 50), ("phone", False, 20), ("email", False, 40),
        ("country", False, 25), ("website", False, 50),
    ],
    "american_users": [
        ("id", True, None), ("name", True, 20), ("surname", True, 20), ("phone", False, 20),
        ("email", False, 40), ("country", False, 25), ("city", False, 25), ("postal_code", False, 15),
        ("address", False, 50),
    ],
    "credit_cards": [
        ("id", True, 9), ("iban", False, 34), ("pan", False, 19), ("pin", False, 25), ("cvv", False, 50),
        ("track1", False, 50), ("track2", False, 50),
    ],
    "products": [
        ("id", True, None), ("product_name", False, 60), ("price", False, 10), ("colour", False, 15),
        ("warehouse_id", False, 10),
    ],
}
COLUMN_RULES["european_users"] = COLUMN_RULES["american_users"]

# Silver transactions (transactions_clean) column order and types.
CLEAN_TRANSACTIONS = _struct(
    ("transaction_id", S), ("card_id", S), ("business_id", S), ("timestamp", T.TimestampNTZType()),
    ("amount", T.DoubleType()), ("declined", I), ("product_ids", S), ("user_id", L),
    ("lat", T.DoubleType()), ("longitude", T.DoubleType()),
)
CLEAN_TRANSACTION_COLUMNS = CLEAN_TRANSACTIONS.fieldNames()

# Silver cards (credit_cards_clean) column order.
CLEAN_CARD_COLUMNS = [
    "card_id", "user_id", "iban", "pan", "pin", "cvv", "track1", "track2", "expiring_date",
]

# Silver users (users_combined) column order.
USER_COLUMNS = [
    "user_id", "name", "surname", "phone", "email", "birth_date", "country", "city",
    "postal_code", "address", "origin",
]
