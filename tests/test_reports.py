"""Reports over the logs, on small made-up records with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re
from collections import Counter

from log_records import records

from tidelog.plans.account_reports import (account_statements, overdrafts, resent_transactions,
                                           unusual_transactions)
from tidelog.plans.bank_balance import decode_transactions
from tidelog.plans.favourite_color import color_switches, favourite_color
from tidelog.plans.indexing import document_history
from tidelog.plans.search import search_documents
from tidelog.plans.word_count import tokenize, trending_words, word_phrases


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def transaction(amount, time="2026-03-02T10:00:00Z"):
    return json.dumps({"name": "x", "amount": amount, "time": time})


def test_statements_carry_the_balance_over_days_in_order_of_transaction_time(spark):
    log = records(spark, [("a", transaction(5, "2026-03-03T00:00:00Z")), ("a", transaction(7, "2026-03-02T23:59:59.999999Z")),
                          ("a", transaction(-3, "2026-03-03T09:00:00Z")), ("b", transaction(1, "1969-12-31T23:59:59Z")),
                          (None, transaction(9)), ("a", "broken")])
    got = rows(account_statements(decode_transactions(log.union(log), "quarantine")))
    assert got == [("a", dt.date(2026, 3, 2), 0, 7, 0, 7), ("a", dt.date(2026, 3, 3), 7, 5, -3, 9),
                   ("b", dt.date(1969, 12, 31), 0, 1, 0, 1)]


def test_resent_transactions_count_once_and_copies_of_a_record_are_not_resent(spark):
    log = records(spark, [("a", transaction(5)), ("a", transaction(5)), ("a", transaction(5)), ("a", transaction(2)),
                          ("b", transaction(5)), (None, transaction(5)), (None, transaction(5)), ("b", None)])
    assert rows(resent_transactions(log.union(log), "quarantine")) == [("a", 2, 10, 7)]


def test_overdrafts_equal_a_walk_through_every_account(spark):
    source, start = random.Random(5), dt.datetime(2026, 3, 2)
    sent = [(source.choice("aaaaaabcdefghijk"), source.randrange(-9, 10), start + dt.timedelta(hours=source.randrange(150)))
            for _ in range(400)] + [("late", -4, start), ("late", 4, start), ("never", 3, start), ("open", -3, start)]
    expected = []
    for key in {key for key, _, _ in sent}:
        balance, period = 0, None
        for moment in sorted({time for k, _, time in sent if k == key}):
            balance += sum(amount for k, amount, time in sent if (k, time) == (key, moment))
            if balance < 0:
                period = period or [key, moment, None, 0]
                period[3] = min(period[3], balance)
            elif period:
                expected.append((*period[:2], moment, period[3]))
                period = None
        if period:
            expected.append(tuple(period))
    tx = spark.createDataFrame([*sent, (None, -5, start)], "key string, amount int, time timestamp")
    assert len(expected) > 10
    assert rows(overdrafts(tx, chunk_rows=20)) == sorted(expected, key=repr)
    assert overdrafts(tx.limit(0)).count() == 0


def test_unusual_amounts_lie_outside_exact_quartiles(spark):
    source, extremes = random.Random(6), [-2 ** 31, 2 ** 31 - 1, 500, -500]
    sent = [(key, amount) for key in "abc" for amount in [source.randrange(-20, 21) for _ in range(90)] + extremes]
    sent += [("same", 7)] * 5 + [("same", 8), ("one", 1), ("two", 1), ("two", 900)]
    tx = [(key, 0, i, amount) for i, (key, amount) in enumerate(sent)]
    expected = []
    for key, partition, offset, amount in tx:
        ordered = sorted(a for k, a in sent if k == key)
        q1, q3 = (ordered[math.ceil(part * len(ordered) / 4) - 1] for part in (1, 3))
        lower, upper = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        if not lower <= amount <= upper:
            expected.append((partition, offset, key, amount, lower, upper))
    log = spark.createDataFrame([*tx, (None, 0, 9999, 5)], "key string, partition int, offset long, amount int")
    assert len(expected) == 13
    assert rows(unusual_transactions(log, chunk_amounts=8)) == sorted(expected, key=repr)


def test_color_switches_compare_the_ends_of_days(spark):
    votes = [("u,red", 1), ("u,blue", 1), ("v,red", 1), ("u,red", 2), ("u,blue", 2), ("v,green", 4), (",red", 4),
             ("v,pink", 5), ("u,red", 6), ("broken", 6), (None, 6)]
    log = spark.createDataFrame([(None, vote, "t", 0, i, dt.datetime(2026, 3, day, 12, 0, i)) for i, (vote, day) in enumerate(votes)],
                                records(spark, [("a", "b")]).schema)
    found = color_switches(log.union(log), "quarantine").collect()
    day = lambda number: dt.date(2026, 3, number)
    assert {tuple(row) for row in found} == {
        (day(1), None, "blue", 1), (day(1), None, "red", 1), (day(4), "red", "green", 1), (day(4), None, "red", 1),
        (day(6), "blue", "red", 1)}
    balance = Counter()
    for row in found:
        balance[row.to_color] += row.users
        balance[row.from_color] -= row.users
    assert all(balance[row.color] == row["count"] for row in favourite_color(log, "quarantine").collect())


def event(key, **fields):
    return json.dumps({"meta": {"id": key}, **fields})


def test_document_history_equals_a_walk_through_the_log(spark):
    source = random.Random(8)
    sent = [(None, event(source.choice("aaab"), v=source.randrange(3))) for _ in range(80)] + [(None, "{"), (None, None)]
    log = records(spark, sent)
    versions = {}
    for row in log.orderBy("offset").collect()[:80]:
        known = versions.setdefault(json.loads(row.value)["meta"]["id"], [])
        if not known or known[-1][1] != row.value:
            known.append((row.timestamp, row.value))
    expected = [(key, i + 1, start, known[i + 1][0] if i + 1 < len(known) else None, value)
                for key, known in versions.items() for i, (start, value) in enumerate(known)]
    assert rows(document_history(log, "quarantine", chunk_seconds=7)) == sorted(expected, key=repr)


def test_trending_words_compare_with_the_calendar_day_before(spark):
    log = records(spark, [(None, "up up down"), (None, "up up up down"), (None, "up down")])
    days = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (2, 3, 5)]
    log = spark.createDataFrame([(*row[:5], day) for row, day in zip(log.orderBy("offset").collect(), days)], log.schema)
    assert rows(trending_words(tokenize(log), k=1)) == [
        (dt.date(2026, 3, 2), 1, "up", 2, 2), (dt.date(2026, 3, 3), 1, "up", 3, 1), (dt.date(2026, 3, 5), 1, "down", 1, 1)]


def test_search_ranks_by_relevance_and_skips_documents_without_a_term(spark):
    docs = [("1", {"title": "Copper copper"}), ("2", {"comment": "copper harbor, old"}), ("3", {"title": 5, "x": "copper"}),
            ("4", {"Description": "ÜBERBLICK"})]
    store = spark.createDataFrame([(i, json.dumps(d)) for i, d in docs] + [("5", "copper")], "id string, doc string")
    mean = 6 / 5

    def score(n, times, length):
        return math.log(1 + (5 - n + 0.5) / (n + 0.5)) * times / (times + 1.2 * (0.25 + 0.75 * length / mean))

    assert rows(search_documents(store, ["harbor copper", "überblick", "none"])) == [
        ("harbor copper", 1, "2", round(score(2, 1, 3) + score(1, 1, 3), 6)),
        ("harbor copper", 2, "1", round(score(2, 2, 2), 6)), ("überblick", 1, "4", round(score(1, 1, 1), 6))]
    assert search_documents(store.limit(0), ["copper"]).count() == 0


def test_phrases_equal_a_count_of_all_pairs(spark):
    source = random.Random(7)
    lines = [" ".join(source.choice(["New york", "a", "b", "c,", "York", "new\t", "é", "x_1\n"]) for _ in range(12)) for _ in range(60)]
    pairs = Counter()
    for line in lines:
        low = line.lower()
        found = list(re.finditer("[a-z0-9_]+", low))
        pairs.update((a[0], b[0]) for a, b in zip(found, found[1:]) if not low[a.end():b.start()].strip(" \t\n\r"))
    n, starts, ends = sum(pairs.values()), Counter(), Counter()
    for (first, second), count in pairs.items():
        starts[first] += count
        ends[second] += count
    h = lambda x: x * math.log(x) if x else 0
    expected = []
    for (first, second), c in pairs.items():
        r, s = starts[first], ends[second]
        if c >= 5 and c * n > r * s:
            expected.append((first, second, c, 2 * (h(c) + h(r - c) + h(s - c) + h(n - r - s + c) + h(n)
                                                    - h(r) - h(n - r) - h(s) - h(n - s))))
    expected.sort(key=lambda row: (-round(row[3], 6), row[:2]))
    log = records(spark, [(None, line) for line in [*lines, None, "", "alone"]])
    got = word_phrases(log, k=6, on_error="quarantine").collect()
    assert len(expected) > 6
    assert [row[:3] for row in got] == [row[:3] for row in expected[:6]]
    assert all(math.isclose(row.score, other[3], abs_tol=2e-6) for row, other in zip(got, expected))
    assert word_phrases(log.limit(0)).count() == 0
