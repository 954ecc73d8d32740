"""CSV sources: typed and inferred reads of awkward delivered text."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.plans.inference import inferred_types
from cardlake.plans.users import USERS, load_rows, load_users_table
from cardlake.schemas import RAW
from cardlake.sources import csv
from cardlake.sources.records import csv_records
from cardlake.storage import TableStore


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "cards.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


# made-up card rows: a PIN with leading zeros, a quoted field holding the
# separator and doubled quotes, and an empty field
CARDS = 'id,pin,track1\nCcU-1,0042,"%B12, ""x""?"\nCcU-2,7,\n'


def test_typed_read_keeps_codes_and_quotes(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "pin", "track1")])
    rows = csv.read_csv_typed(spark, _write(CARDS), schema).orderBy("id").collect()
    assert rows[0].pin == "0042"
    assert rows[0].track1 == '%B12, "x"?'
    assert rows[1].track1 is None


def test_inferred_read_turns_codes_into_numbers(spark):
    rows = csv.read_csv_inferred(spark, _write(CARDS)).orderBy("id").collect()
    assert rows[0].pin == 42


def test_positional_read_derives_columns(spark):
    df = csv.read_csv_columns(spark, _write(CARDS), ["id", "@pin", "track1"],
                              derive={"pin_number": lambda: F.col("@pin").try_cast("int"),
                                      "region": lambda: F.lit("Europe")})
    assert df.columns == ["id", "track1", "pin_number", "region"]
    assert sorted(r.pin_number for r in df.collect()) == [7, 42]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_round_trip_through_csv(spark, scale):
    from cardlake.schemas import FEEDS
    from cardlake.sources.feeds import Feeds

    from conftest import data_dir

    folder = tempfile.mkdtemp(prefix="delivery-")
    feeds = Feeds(spark, data_dir(scale))
    for name in FEEDS:
        csv.write_csv(feeds.read(name), f"{folder}/{name}.csv", csv.separator(name))
    back = csv.CsvFeeds(spark, folder)
    for name in FEEDS:
        original = feeds.read(name)
        copy = back.read(name)
        assert copy.schema == original.schema
        # text fields that are empty strings come back as empty strings, NULLs as NULL
        assert copy.exceptAll(original).isEmpty() and original.exceptAll(copy).isEmpty(), name


def test_several_tasks_read_one_file_with_line_breaks_in_fields(spark):
    # Made-up fields with quotes, separators, empty lines and line breaks of both kinds.
    pick = random.Random(3)
    pieces = ["a", "é", ",", '"', "\n", "\r\n", "\n\n", " ", "long text " * 20]
    rows = [(i, "".join(pick.choice(pieces) for _ in range(pick.randint(0, 12))) or None, pick.choice(["", None, "x"])) for i in range(3000)]
    rows[1500] = (1500, 'one "field"\n' * 5000, "")
    folder = tempfile.mkdtemp(prefix="csv-") + "/rows"
    original = spark.createDataFrame(rows, "id long, note string, code string")
    csv.write_csv(original.coalesce(1), folder)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        back = csv.read_csv_typed(spark, folder, original.schema)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, original.collect()))
        tasks = csv_records(spark, folder).select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_files_without_records(spark):
    schema = T.StructType([T.StructField("id", T.StringType())])
    assert csv.read_csv_typed(spark, _write(""), schema).isEmpty()
    assert csv.read_csv_typed(spark, _write("id\n"), schema).isEmpty()
    assert csv.read_csv_typed(spark, _write("id\r\n\r\n7\r\n"), schema).collect()[0].id == "7"


def test_inferred_types_fit_every_value(spark):
    # Made-up columns; the name says which type all values fit.
    columns = {"whole": ["-7", "0042", None, "", "9223372036854775807"], "too_long": ["9223372036854775808", "1", None, "-07", "0"],
               "decimal": ["1.50", "-3", "007.1", "", "0.5"], "point": ["1.", "2", "3", "4", "5"], "padded": [" 1", "2", None, None, None],
               "time": ["2024-02-29 23:59:59", "2024-01-01T00:00:00", None, "", None], "no_time": ["2023-02-29 00:00:00", None, None, None, None],
               "nothing": [None, "", None, "", None], "a.b": ["x", "1", "2", "3", "4"]}
    table = spark.createDataFrame(list(zip(*columns.values(), strict=True)), T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    found = {r.column_name: (r.position, r.inferred_type, r.filled, r.zeros_lost) for r in inferred_types(table, "t").collect()}
    assert found == {"whole": (1, "bigint", 3, 1), "too_long": (2, "double", 4, 1), "decimal": (3, "double", 4, 1), "point": (4, "string", 5, 0),
                     "padded": (5, "string", 2, 0), "time": (6, "timestamp", 2, 0), "no_time": (7, "string", 1, 0), "nothing": (8, "string", 0, 0),
                     "a.b": (9, "string", 5, 0)}


def test_users_are_loaded_into_a_declared_table(spark):
    folder, schema = tempfile.mkdtemp(prefix="users-"), RAW["american_users"]
    made_up = {"american": [(1, "Ana", "Ruiz", None, "", "Mar 7, 1990", "US", "X", "0042", "1 Elm,\n2nd floor"), (2, "Bo", "Li", *[None] * 7)],
               "european": [(2, "Bo", "Li", None, None, "3/14/65", *[None] * 4), (3, "Él", " Ø ", None, None, "3/14/65", *[None] * 4),
                            (None, "No", "Id", *[None] * 7), (3, "Él", "Z", *[None] * 8)]}
    for name, rows in made_up.items():
        csv.write_csv(spark.createDataFrame([r[:10] for r in rows], schema), f"{folder}/{name}.csv")
    store = TableStore(spark, folder)
    loaded = load_users_table(store, f"{folder}/american.csv", f"{folder}/european.csv")
    assert loaded.schema == USERS
    rows = {r.user_id: r for r in loaded.collect()}
    assert sorted(rows) == [1, 2, 3] and [rows[i].region for i in (1, 2, 3)] == ["America", "America", "Europe"]
    assert (rows[1].email, rows[1].birth_date, rows[1].postal_code, rows[1].address) == ("", dt.date(1990, 3, 7), "0042", "1 Elm,\n2nd floor")
    assert rows[3].birth_date is None and rows[3].surname == " Ø "
    rejected = store.read("users_rejected").select("user_id", "surname", "reason").collect()
    assert {tuple(r) for r in rejected} == {(2, "Li", "duplicate_key"), (3, "Z", "duplicate_key"), (None, "Id", "null_key")}
    with pytest.raises(TypeError):
        load_rows(store, "users", "user_id", spark.createDataFrame([("7",)], "user_id string"))
