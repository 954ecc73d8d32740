"""Signs of stolen cards: payments too far apart to travel between, and places where such cards had paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.plans.gold import CARD_STATUS_SQL, card_status
from cardlake.plans.silver import CLEAN_FACTS_CTE
from cardlake.session import materialize

EARTH_RADIUS_KM = 6371.0
MAX_SPEED_KMH = 1000.0


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two (lat, longitude) structs in degrees; less than a metre is 0."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    north, east = F.sin((lat_b - lat_a) / 2), F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    chord = F.sqrt(north * north + F.cos(lat_a) * F.cos(lat_b) * east * east)
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(chord, F.lit(1.0)))
    return F.when(km < 0.001, 0.0).otherwise(km)


def card_travel_alerts(clean: DataFrame, max_speed: float = MAX_SPEED_KMH) -> DataFrame:
    """Payment attempts that their card could reach from its attempt before only faster than ``max_speed`` km/h.

    Works on cleaned transactions: a repeated row follows its equal at distance 0,
    so it neither adds nor hides an alert.  Attempts are compared within a card's
    day, and each day starts with the last attempt of the card's day before, so
    that a card with very many attempts is spread over its days.
    """
    order = ["timestamp", "transaction_id", "lat", "longitude"]
    attempts = (clean.where("card_id IS NOT NULL AND timestamp IS NOT NULL AND lat BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
                .select("card_id", F.to_date("timestamp").alias("day"), F.struct(*order).alias("at")))
    last_of_day = attempts.groupBy("card_id", "day").agg(F.max("at").alias("at"))
    next_day = F.lead("day").over(Window.partitionBy("card_id").orderBy("day"))
    carried = last_of_day.select("card_id", next_day.alias("day"), "at", F.lit(True).alias("carried")).where("day IS NOT NULL")
    before = F.lag("at").over(Window.partitionBy("card_id", "day").orderBy("at"))
    pairs = (attempts.withColumn("carried", F.lit(False)).unionByName(carried)
             .select("card_id", "at", "carried", before.alias("before")).where("NOT carried AND before IS NOT NULL"))
    hours = F.timestamp_diff("SECOND", F.col("before.timestamp"), F.col("at.timestamp")) / 3600
    return (pairs.withColumn("distance_km", distance_km(F.col("before"), F.col("at"))).where(F.col("distance_km") > max_speed * hours)
            .select("card_id", "at.transaction_id", "at.timestamp", F.col("before.transaction_id").alias("previous_id"),
                    F.col("before.timestamp").alias("previous_timestamp"), "distance_km"))


def common_purchase_points(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """How many of the cards that paid at each company are inactive now, and ``lift``: that share against the usual one.

    A card counts once per company.  ``lift`` is NULL if no paying card is inactive.
    """
    inactive = card_status(facts).where("status = 'INACTIVA'").select("card_id", F.lit(1).alias("inactive"))
    names = companies.select(F.col("company_id").alias("business_id"), "company_name")
    paid = facts.where("declined = 0 AND card_id IS NOT NULL").select("business_id", "card_id").distinct()
    paid = materialize(paid.join(names, "business_id").join(inactive, "card_id", "left"), "cards-by-company")
    share = F.count("inactive") / F.count(F.lit(1))
    usual = paid.select("card_id", "inactive").distinct().agg(share).scalar()
    return (paid.groupBy(F.col("business_id").alias("company_id"), "company_name")
            .agg(F.count(F.lit(1)).alias("cards"), F.count("inactive").alias("inactive_cards"), share.alias("share"))
            .select("company_id", "company_name", "cards", "inactive_cards", F.try_divide("share", usual).alias("lift")))


# --- Reference SQL (DuckDB) ------------------------------------------------------------

CARD_TRAVEL_ALERTS_SQL = f"""WITH {CLEAN_FACTS_CTE},
p AS (SELECT card_id, transaction_id, "timestamp", lat, longitude, lag(transaction_id) OVER w AS previous_id, lag("timestamp") OVER w AS previous_timestamp,
             lag(lat) OVER w AS lat0, lag(longitude) OVER w AS lon0
      FROM (SELECT DISTINCT card_id, transaction_id, "timestamp", lat, longitude FROM facts)
      WHERE card_id IS NOT NULL AND "timestamp" IS NOT NULL AND lat BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      WINDOW w AS (PARTITION BY card_id ORDER BY "timestamp", transaction_id, lat, longitude)),
d AS (SELECT *, 2 * 6371 * asin(least(1, sqrt(sin(radians(lat - lat0) / 2) ** 2
             + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(longitude - lon0) / 2) ** 2))) AS km
      FROM p WHERE previous_id IS NOT NULL)
SELECT card_id, transaction_id, "timestamp", previous_id, previous_timestamp, km AS distance_km
FROM d WHERE km >= 0.001 AND km > 1000 * epoch("timestamp" - previous_timestamp) / 3600"""

COMMON_PURCHASE_POINTS_SQL = f"""WITH {CLEAN_FACTS_CTE},
s AS ({CARD_STATUS_SQL}),
paid AS (SELECT DISTINCT c.company_id, c.company_name, f.card_id, s.status = 'INACTIVA' AS inactive
         FROM facts f JOIN companies c ON c.company_id = f.business_id JOIN s ON s.card_id = f.card_id WHERE f.declined = 0),
u AS (SELECT COUNT(*) FILTER (inactive) / COUNT(*) AS usual FROM (SELECT DISTINCT card_id, inactive FROM paid))
SELECT company_id, company_name, COUNT(*) AS cards, COUNT(*) FILTER (inactive) AS inactive_cards,
       COUNT(*) FILTER (inactive) / COUNT(*) / NULLIF((SELECT usual FROM u), 0) AS lift
FROM paid GROUP BY 1, 2"""
