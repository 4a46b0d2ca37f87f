"""Transactions: decoding, amount coercion, bad records and balances."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from log_records import records
from tidelog.functions.payloads import transaction_columns
from tidelog.plans import bank_balance as bb

TX = [
    ("a", '{"name":"a","amount":10,"time":"2024-01-01T00:00:05Z"}'),
    ("a", '{"name":"a","amount":5,"time":"2024-01-01T00:00:01Z"}'),
    ("a", '{"name":"z","amount":-20,"time":"2024-01-01T00:00:06.120999Z"}'),
    ("b", '{"name":"b","amount":0,"time":"1969-12-31T23:59:59Z"}'),
    ("c", '{"name":"c","amount":2147483647,"time":"2024-01-01T00:00:00Z"}'),
    ("c", '{"name":"c","amount":1,"time":"2024-01-01T00:00:00Z"}'),
    (None, '{"name":"d","amount":9,"time":"2024-01-01T00:00:00Z"}'),
]


def test_balances_fixture(spark):
    got = {r.key: (r["count"], r.balance, r.time) for r in bb.bank_balance(records(spark, TX)).collect()}
    assert got == {
        "a": (3, -5, "2024-01-01T00:00:06.120Z"),
        "b": (1, 0, "1970-01-01T00:00:00Z"),
        "c": (2, 2147483648, "2024-01-01T00:00:00Z"),
    }


def test_balance_records_json(spark):
    bal = bb.bank_balance(records(spark, TX))
    got = {r.key: r.value for r in bb.balance_records(bal).collect()}
    assert got["a"] == '{"count":3,"balance":-5,"time":"2024-01-01T00:00:06.120Z"}'


AMOUNTS = [("7.9", 7), ("-7.9", -7), ('"12"', 12), ('"7.9"', 7), ('"abc"', 0), ("true", 1),
           ("false", 0), ("null", 0), ("[1]", 0), ("1e2", 100), ('" 12 "', 12), ('{"x":1}', 0)]


@pytest.mark.parametrize("amount,coerced", AMOUNTS)
def test_amount_coercion(spark, amount, coerced):
    df = records(spark, [("k", f'{{"amount":{amount},"time":"2024-01-01T00:00:00Z"}}')])
    assert [r.amount for r in bb.decode_transactions(df).collect()] == [coerced]


# Malformed payloads, made up for the test.
BAD = [None, "{", "[]", '"text"', '{"time":"2024-01-01T00:00:00Z"}', '{"amount":1}',
       '{"amount":1,"time":"2024-01-01"}', '{"amount":1,"time":"2024-02-30T00:00:00Z"}',
       '{"amount":1,"amount":2,"time":"2024-01-01T00:00:00Z"}',
       '{"amount":3000000000,"time":"2024-01-01T00:00:00Z"}', ""]


@pytest.mark.parametrize("value", BAD)
def test_bad_transactions(spark, value):
    df = records(spark, [("k", value)])
    with pytest.raises(Exception, match="bad record"):
        bb.bank_balance(df).collect()
    assert len(bb.transaction_quarantine(df).collect()) == 1
    assert bb.bank_balance(df, "quarantine").count() == 0


def test_copies_count_once_and_retries_twice(spark):
    base = records(spark, TX[:2])
    doubled = base.unionByName(base)  # an export that delivered every record twice
    got = {r.key: r["count"] for r in bb.bank_balance(doubled).collect()}
    assert got == {"a": 2}
    retry = records(spark, [TX[0], TX[0]])  # same payload again at a new offset
    assert {r.key: r["count"] for r in bb.bank_balance(retry).collect()} == {"a": 2}


def test_changelog_ends_at_balance(spark):
    df = records(spark, TX)
    log = bb.balance_changelog(df, chunk_offsets=2).collect()
    last = {}
    for r in sorted(log, key=lambda r: (r.partition, r.offset)):
        last[r.key] = (r["count"], r.balance, r.time)
    final = {r.key: (r["count"], r.balance, r.time) for r in bb.bank_balance(df).collect()}
    assert last == final
    a_steps = [(r["count"], r.balance, r.time) for r in sorted(log, key=lambda r: r.offset) if r.key == "a"]
    assert a_steps == [(1, 10, "2024-01-01T00:00:05Z"), (2, 15, "2024-01-01T00:00:05Z"),
                       (3, -5, "2024-01-01T00:00:06.120Z")]


def test_int32_fold_wraps(spark):
    got = {r.key: (r["count"], r.balance) for r in bb.balance_fold_int32(records(spark, TX)).collect()}
    assert got["c"] == (2, -2147483648)
    big = records(spark, [("k", '{"amount":4294967297,"time":"2024-01-01T00:00:00Z"}')])
    assert [r.balance for r in bb.balance_fold_int32(big).collect()] == [1]


def test_result_ignores_record_order(spark):
    df = records(spark, TX)
    shuffled = df.orderBy("offset", ascending=False).repartition(3)
    a = sorted(tuple(r) for r in bb.bank_balance(df).collect())
    b = sorted(tuple(r) for r in bb.bank_balance(shuffled).collect())
    assert a == b


def test_balance_matches_sql(spark, small_dir):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW bank_transactions AS SELECT * FROM '{small_dir}/bank_transactions.parquet'")
    expected = sorted(con.sql(bb.BANK_BALANCE_SQL).fetchall())
    got = sorted(tuple(r) for r in bb.bank_balance_job(spark, small_dir).collect())
    assert got == expected


def test_fold_by_key_equals_wrapped_aggregate(spark, small_dir):
    a = sorted(tuple(r) for r in bb.balance_fold_int32_job(spark, small_dir).collect())
    b = sorted(tuple(r) for r in bb.fold_balances_job(spark, small_dir).collect())
    assert a == b


def test_estimates_within_bounds(spark, small_dir):
    exact = bb.bank_balance_job(spark, small_dir).count()
    est = bb.distinct_accounts_job(spark, small_dir).first().accounts
    assert abs(est - exact) <= 0.05 * exact
    amounts = sorted(r.amount for r in bb.decode_transactions(
        bb.transaction_log(spark, small_dir), "quarantine").where("key IS NOT NULL").collect())
    q = bb.amount_quantiles_job(spark, small_dir).first()
    n = len(amounts)
    import math
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        target = math.ceil(p * n)
        allowed = {amounts[i - 1] for i in range(max(1, target - int(0.01 * n)), min(n, target + int(0.01 * n)) + 1)}
        assert q[name] in allowed


def test_time_text_ignores_session_time_zone(spark):
    df = records(spark, TX[:3])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.key: r.time for r in bb.bank_balance(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {"a": "2024-01-01T00:00:06.120Z"}


def test_values_at_the_edges_of_the_decoders(spark):
    """Payloads made up for the test, with the amount each must give; None for a bad record."""
    record = lambda amount, time="2024-01-01T00:00:00Z": '{"amount":%s,"time":"%s"}' % (amount, time)
    cases = [(record('"7.99"'), 7), (record("7.99e0"), 7), (record('"-7.96"'), -7), (record('"2147483647.99"'), 2147483647),
             (record("1e40"), None), (record("1") + " trailing", None), (record("1") + record("2"), None),
             (record("1") + ',"#end#"', None), (" " + record("3") + " ", 3), (record("1", "2024-01-01T00:00:00Z\\n"), None)]
    df = records(spark, [("k", value) for value, _ in cases])
    columns = transaction_columns(F.col("value"))
    rows = df.select("offset", columns["amount"].alias("amount"), columns["reason"].alias("reason")).orderBy("offset").collect()
    assert [None if row.reason else row.amount for row in rows] == [amount for _, amount in cases]
    wrapped = transaction_columns(F.col("value"), wrap_amounts=True)
    huge = df.where("offset = 4").select(wrapped["amount"].alias("amount"), wrapped["reason"].alias("reason")).first()
    assert tuple(huge) == (0, None)


def test_far_future_times_are_cut_to_milliseconds(spark):
    df = records(spark, [("k", '{"amount":1,"time":"9000-01-01T00:00:00.999999Z"}')])
    assert bb.bank_balance(df).first().time == "9000-01-01T00:00:00.999Z"
