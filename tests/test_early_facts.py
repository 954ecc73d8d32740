"""Payments are held until their card, company and customer are known."""

from __future__ import annotations

import pytest

from cardlake.growing import GrowingTable
from cardlake.jobs import streams as jobs
from cardlake.schemas import RAW
from cardlake.storage import TableStore
from cardlake.streaming import early_facts as E

from conftest import assert_same_bag, data_dir, duck_rows, duck_views, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, folder):
    got = rows_of(jobs.early_facts_stream(spark, data_dir(folder)))
    assert_same_bag(got, duck_rows(duck_views(data_dir(folder)), E.EARLY_FACTS_SQL))


@pytest.fixture
def feed(spark, tmp_path):
    """A feed folder to which rows (given by their first columns) can be delivered."""
    for name in ("transactions", *E.PARENTS):
        (tmp_path / f"{name}.parquet").mkdir()

    def deliver(name, *rows):
        fields = RAW[name].fieldNames()
        full = [tuple(row.get(f) for f in fields) for row in rows]
        spark.createDataFrame(full, RAW[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path), deliver


def pay(id_, card, company, user):
    return {"id": id_, "card_id": card, "business_id": company, "user_id": user, "amount": "1.00", "declined": 0}


def test_held_with_what_they_lack_and_released_by_the_last_parent(spark, feed, tmp_path):
    folder, deliver = feed
    root = str(tmp_path / "root")
    store = TableStore(spark, f"{root}/early_facts_stream/tables")

    def run():
        facts = sorted(r.transaction_id for r in jobs.early_facts_stream(spark, folder, root).collect())
        held = {r.transaction_id: (r.lacks_card, r.lacks_company, r.lacks_user) for r in E.read_held(store).collect()}
        return facts, held

    deliver("transactions", pay("A", "c", "b", 1), pay("B", None, "b", None), pay("C", None, None, None), pay("A", "c", "b", 1))
    assert run() == (["C"], {"A": ("c", "b", "1"), "B": (None, "b", None)})
    deliver("companies", {"company_id": "b"})
    deliver("european_users", {"id": 1})
    assert run() == (["B", "C"], {"A": ("c", None, None)})
    E.compact_held(store)
    deliver("transactions", pay("A", "c", "b", 1), pay("D", "c", "b", 2))
    deliver("american_users", {"id": 1})
    assert run() == (["B", "C"], {"A": ("c", None, None), "D": ("c", None, "2")})
    deliver("credit_cards", {"id": "c"}, {"id": None})
    assert run() == (["A", "B", "C"], {"D": (None, None, "2")})
    assert run() == (["A", "B", "C"], {"D": (None, None, "2")})


def test_parents_after_the_payment_and_a_batch_that_fails_half_way(spark, feed, tmp_path, monkeypatch):
    folder, deliver = feed
    root = str(tmp_path / "root")
    for name, row in (("transactions", pay("A", "c", "b", None)), ("credit_cards", {"id": "c"})):
        deliver(name, row)
        assert jobs.early_facts_stream(spark, folder, root).count() == 0
    deliver("companies", {"company_id": "b"})
    append, calls = GrowingTable.append, []

    def failing(table, rows, writer=None, batch=0):
        if table.location.endswith("held_facts"):
            calls.append(batch)
            raise OSError("the disk is full")
        append(table, rows, writer, batch)

    with monkeypatch.context() as patch:
        patch.setattr(GrowingTable, "append", failing)
        with pytest.raises(Exception, match="disk is full"):
            jobs.early_facts_stream(spark, folder, root)
    assert calls
    assert [r.transaction_id for r in jobs.early_facts_stream(spark, folder, root).collect()] == ["A"]
    assert E.read_held(TableStore(spark, f"{root}/early_facts_stream/tables")).count() == 0


def test_payments_are_not_shuffled_to_look_up_many_parents(spark):
    facts = spark.range(20_000).selectExpr("cast(id AS string) AS card_id", "'b' AS business_id", "id AS user_id")
    parents = spark.range(19_999).selectExpr("explode(array('card_id', 'user_id')) AS parent", "cast(id AS string) AS key")
    unknown = E._unknown(facts.selectExpr("struct(*) AS fact"), parents)
    assert rows_of(unknown.orderBy("parent")) == [("business_id", "b"), ("card_id", "19999"), ("user_id", "19999")]
    judged = E._lacking(facts, unknown)
    assert "Exchange hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()
    assert judged.where("lacks_card IS NOT NULL OR lacks_user IS NOT NULL").count() == 1
    assert judged.where("lacks_company = 'b'").count() == 20_000
