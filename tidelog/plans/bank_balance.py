"""Bank balance: each account's transaction count, balance and latest transaction time.

Input is a keyed log of JSON transactions ``{"name","amount","time"}``; the record key
is the account (the payload ``name`` is never read). Amounts are coerced like a lenient
JSON reader: numbers truncate toward zero, numeric strings parse, ``true`` is 1, any
other present value is 0. Bad records (null value, not a JSON object, a missing amount
or time, a time that is not an ISO-8601 instant ending in Z, an amount beyond 32 bits)
fail the job or are quarantined. Balances accumulate in BIGINT.

Plans: values are decoded in the scan stage, and copies of a record are then collapsed
on (topic, partition, offset, key) over the narrow decoded rows (fixed-width amount and
time), so the de-duplication shuffle carries a few bytes per record instead of the JSON
text, and it spreads evenly whatever the key skew. The per-account aggregate runs with
map-side partial aggregation, so the busiest account (a tenth of the log) is combined
in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.payloads import transaction_columns, transaction_fields
from tidelog.functions.times import millis_to_iso
from tidelog.operators.aggregates import balance_aggregates, format_balances, wrapped_balances
from tidelog.operators.bad_records import QUARANTINE, bad_records, good_records
from tidelog.operators.estimates import distinct_estimate, quantile_estimates
from tidelog.operators.running import offset_bucket, running_totals
from tidelog.plans import table_path
from tidelog.sources.records import COORDINATES, LOG_ORDER, read_records
from tidelog.sources.sinks import published

TRANSACTION_LOG = "bank_transactions"


def checked_transactions(records: DataFrame, wrap_amounts: bool = False) -> DataFrame:
    """Records with decoded ``amount`` and ``time`` and a ``reason`` for bad ones."""
    fields = transaction_fields(F.col("value"))
    parsed = records.select("*", *[c.alias(f"__{n}") for n, c in fields.items()])
    cols = transaction_columns(F.col("value"), wrap_amounts, {n: F.col(f"__{n}") for n in fields})
    return parsed.select("key", "value", "topic", "partition", "offset", "timestamp",
                          *[c.alias(n) for n, c in cols.items()])


def decode_transactions(records: DataFrame, on_error: str = "fail",
                        wrap_amounts: bool = False, collapse_copies: bool = True) -> DataFrame:
    """Typed transactions ``(key, partition, offset, amount, time)`` of the good records,
    one row per record (copies collapsed after decoding). With ``collapse_copies=False``
    every input row counts, for record frames derived from tables rather than logs."""
    good = good_records(checked_transactions(records, wrap_amounts), on_error)
    narrow = good.select("key", "topic", "partition", "offset", "amount", "time")
    if collapse_copies:
        narrow = narrow.dropDuplicates([*COORDINATES, "key"])
    return narrow.select("key", "partition", "offset", "amount", "time")


def transaction_quarantine(records: DataFrame) -> DataFrame:
    """Bad transaction records as received, with a reason, one row per record."""
    bad = bad_records(checked_transactions(records))
    return bad.dropDuplicates(COORDINATES).select("partition", "offset", "key", "value", "reason")


def fault_counts(records: DataFrame) -> DataFrame:
    """Bad transaction records per reason: ``(reason, records)``, to watch producer health."""
    return transaction_quarantine(records).groupBy("reason").agg(F.count("*").alias("records"))


def bank_balance(records: DataFrame, on_error: str = "fail", collapse_copies: bool = True) -> DataFrame:
    """``(key, count, balance, time)`` per account; works on streams in update mode
    (format the streamed aggregate with ``format_balances``)."""
    tx = decode_transactions(records, on_error, collapse_copies=collapse_copies)
    return format_balances(balance_aggregates(tx))


def balance_records(balances: DataFrame) -> DataFrame:
    """Output log records: key the account, value ``{"count":C,"balance":B,"time":"T"}``."""
    return balances.select("key", F.to_json(F.struct("count", "balance", "time")).alias("value"))


def balance_changelog(records: DataFrame, on_error: str = "fail",
                      chunk_offsets: int = 1 << 17) -> DataFrame:
    """Every successive balance: one row per good record with its account's count,
    balance and time after it, records of an account taken in (partition, offset) order.

    Running totals are computed per chunk of ``chunk_offsets`` offsets plus the totals
    of earlier chunks, so the busiest account is spread over many tasks.
    """
    tx = decode_transactions(records, on_error).where(F.col("key").isNotNull())
    ms = F.unix_millis(F.col("time"))
    run = running_totals(tx, ["key"], LOG_ORDER, offset_bucket(chunk_offsets),
                         sums={"count": F.lit(1).cast("bigint"),
                               "balance": F.col("amount").cast("bigint")},
                         maxes={"time_ms": ms})
    return run.select("partition", "offset", "key", "count", "balance",
                      millis_to_iso(F.greatest(F.col("time_ms"), F.lit(0).cast("bigint"))).alias("time"))


def balance_fold_int32(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """Balances as a 32-bit consumer keeps them: count and balance wrap at 32 bits
    (two's complement) and amounts keep their low 32 bits."""
    tx = decode_transactions(records, on_error, wrap_amounts=True)
    return wrapped_balances(tx)


def records_per_key(records: DataFrame) -> DataFrame:
    """Records per account without decoding: null keys and null values are skipped.
    Copies are collapsed on the coordinates and key alone; the values never travel."""
    present = records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    distinct = present.select("key", *COORDINATES).distinct()
    return distinct.groupBy("key").agg(F.count("*").alias("count"))


def top_accounts(balances: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the highest balance, ties broken by key:
    ``(rank, key, balance)``. Planned as a take-ordered (per-task top k, then merge)."""
    top = balances.orderBy(F.col("balance").desc(), F.col("key").asc()).limit(k)
    w = Window.orderBy(F.col("balance").desc(), F.col("key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "balance")


def amount_quantiles(tx: DataFrame) -> DataFrame:
    """One row: approximate p50, p90 and p99 of the amounts (rank error at most 0.01%)."""
    return quantile_estimates(tx, F.col("amount"), {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def distinct_accounts(tx: DataFrame) -> DataFrame:
    """One row: estimated number of accounts with a good transaction."""
    return distinct_estimate(tx.where(F.col("key").isNotNull()), F.col("key"), "accounts")


# ---- jobs over a data folder -------------------------------------------------------

def transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction log; the decoders collapse copies after decoding."""
    return read_records(spark, table_path(data_dir, TRANSACTION_LOG))


def bank_balance_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return bank_balance(transaction_log(spark, data_dir), on_error)


def bank_balance_records_job(spark: SparkSession, data_dir: str,
                             on_error: str = QUARANTINE) -> DataFrame:
    return published(balance_records(bank_balance_job(spark, data_dir, on_error)), "bank-balance-output")


def bank_balance_changelog_job(spark: SparkSession, data_dir: str,
                               on_error: str = QUARANTINE) -> DataFrame:
    return balance_changelog(transaction_log(spark, data_dir), on_error)


def decode_transactions_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE,
                            quarantine_path: str | None = None) -> DataFrame:
    records = transaction_log(spark, data_dir)
    if quarantine_path:
        transaction_quarantine(records).write.mode("append").parquet(quarantine_path)
    return decode_transactions(records, on_error)


def transaction_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_quarantine(transaction_log(spark, data_dir))


def transaction_fault_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fault_counts(transaction_log(spark, data_dir))


def balance_fold_int32_job(spark: SparkSession, data_dir: str,
                           on_error: str = QUARANTINE) -> DataFrame:
    return balance_fold_int32(transaction_log(spark, data_dir), on_error)


def records_per_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_per_key(transaction_log(spark, data_dir))


def top_accounts_job(spark: SparkSession, data_dir: str, k: int = 20,
                     on_error: str = QUARANTINE) -> DataFrame:
    return top_accounts(bank_balance_job(spark, data_dir, on_error), k)


def amount_quantiles_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    tx = decode_transactions(transaction_log(spark, data_dir), on_error)
    return amount_quantiles(tx.where(F.col("key").isNotNull()))


def distinct_accounts_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    # Copies cannot change a distinct count, so they need no shuffle here.
    return distinct_accounts(decode_transactions(transaction_log(spark, data_dir), on_error, collapse_copies=False))


def fold_balances_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    """The 32-bit balance as an explicit ordered fold (``fold_by_key``) over chunks of
    offsets, combined in order; it must equal ``balance_fold_int32``."""
    from tidelog.operators.aggregates import fold_by_key
    tx = decode_transactions(transaction_log(spark, data_dir), on_error, wrap_amounts=True)
    tx = tx.where(F.col("key").isNotNull()).select(
        "key", "partition", "offset", "amount",
        F.unix_millis(F.col("time")).alias("ms"))

    def wrap(n: int) -> int:
        return (n + 2 ** 31) % 2 ** 32 - 2 ** 31

    def step(state, row):
        count, balance, ms = state
        return wrap(count + 1), wrap(balance + int(row["amount"])), max(ms, int(row["ms"]))

    def combine(a, b):
        return wrap(a[0] + b[0]), wrap(a[1] + b[1]), max(a[2], b[2])

    chunk = F.col("partition").cast("bigint") * F.lit(1 << 40) + F.floor(F.col("offset") / F.lit(1 << 17))
    folded = fold_by_key(tx, "key", LOG_ORDER, (0, 0, 0), step,
                         "count int, balance int, time_ms bigint", combine=combine, bucket=chunk)
    return folded.select("key", "count", "balance", millis_to_iso(F.col("time_ms")).alias("time"))


# ---- equivalent SQL (DuckDB), used by the tests over the view ``bank_transactions``

# Decoded good transactions with the coerced amount as an exact number.
_DECODED_SQL = r"""
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM bank_transactions
), parsed AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM recs WHERE value IS NOT NULL
), fields AS (
  SELECT *, json_type(j) AS jt, j->'amount' AS a, json_type(j->'amount') AS a_type,
         j->>'time' AS t, json_type(j->'time') AS tt
  FROM parsed
), coerced AS (
  SELECT *,
    CASE
      WHEN a_type = 'BOOLEAN' THEN CASE WHEN a::VARCHAR = 'true' THEN 1 ELSE 0 END
      WHEN a_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(a::VARCHAR AS HUGEINT)
      WHEN a_type = 'DOUBLE' THEN TRY_CAST(trunc(a::DOUBLE) AS HUGEINT)
      WHEN a_type = 'VARCHAR' THEN COALESCE(
          CASE WHEN regexp_matches(trim(a->>'$'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(a->>'$') AS HUGEINT) END,
          TRY_CAST(trunc(TRY_CAST(trim(a->>'$') AS DOUBLE)) AS HUGEINT),
          CASE WHEN TRY_CAST(trim(a->>'$') AS DOUBLE) IS NULL THEN 0 END)
      ELSE 0
    END AS amount_exact,
    CASE WHEN tt = 'VARCHAR'
          AND regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$')
         THEN TRY_CAST(substr(t, 1, least(length(t) - 1, 26)) AS TIMESTAMP) END AS ts
  FROM fields
)
SELECT key, "partition", "offset", amount_exact, ts FROM coerced
WHERE jt = 'OBJECT' AND a IS NOT NULL AND t IS NOT NULL AND ts IS NOT NULL
  AND amount_exact BETWEEN -2147483648 AND 2147483647
  AND j IS NOT NULL AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
"""

BANK_BALANCE_SQL = r"""
WITH tx AS (""" + _DECODED_SQL + r"""),
agg AS (
  SELECT key, count(*)::BIGINT AS count, sum(amount_exact)::BIGINT AS balance,
         greatest(max(epoch_us(ts) // 1000), 0) AS ms
  FROM tx WHERE key IS NOT NULL GROUP BY key
)
SELECT key, count, balance,
       regexp_replace(strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '\.000Z$', 'Z') AS time
FROM agg
"""

RECORDS_PER_KEY_SQL = r"""
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM bank_transactions)
SELECT key, count(*)::BIGINT AS count FROM recs
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

TOP_ACCOUNTS_SQL = r"""
WITH b AS (""" + BANK_BALANCE_SQL + r""")
SELECT (row_number() OVER (ORDER BY balance DESC, key ASC))::INT AS rank, key, balance
FROM b ORDER BY balance DESC, key ASC LIMIT 20
"""

TRANSACTION_QUARANTINE_SQL = r"""
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM bank_transactions
), parsed AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM recs
), fields AS (
  SELECT *, json_type(j) AS jt, j->'amount' AS a, json_type(j->'amount') AS a_type,
         j->>'time' AS t, json_type(j->'time') AS tt
  FROM parsed
), coerced AS (
  SELECT *,
    CASE
      WHEN a_type = 'BOOLEAN' THEN CASE WHEN a::VARCHAR = 'true' THEN 1 ELSE 0 END
      WHEN a_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(a::VARCHAR AS HUGEINT)
      WHEN a_type = 'DOUBLE' THEN TRY_CAST(trunc(a::DOUBLE) AS HUGEINT)
      WHEN a_type = 'VARCHAR' THEN COALESCE(
          CASE WHEN regexp_matches(trim(a->>'$'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(a->>'$') AS HUGEINT) END,
          TRY_CAST(trunc(TRY_CAST(trim(a->>'$') AS DOUBLE)) AS HUGEINT),
          CASE WHEN TRY_CAST(trim(a->>'$') AS DOUBLE) IS NULL THEN 0 END)
      ELSE 0
    END AS amount_exact,
    CASE WHEN tt = 'VARCHAR'
          AND regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$')
         THEN TRY_CAST(substr(t, 1, least(length(t) - 1, 26)) AS TIMESTAMP) END AS ts
  FROM fields
), checked AS (
  SELECT "partition", "offset", key, value, CASE
    WHEN value IS NULL THEN 'null value'
    WHEN j IS NULL OR len(json_keys(j)) <> len(list_distinct(json_keys(j))) THEN 'invalid JSON'
    WHEN jt <> 'OBJECT' THEN 'not a JSON object'
    WHEN a IS NULL THEN 'missing amount'
    WHEN t IS NULL AND tt IS NULL THEN 'missing time'
    WHEN ts IS NULL THEN 'time is not an ISO-8601 instant ending in Z'
    WHEN amount_exact IS NULL OR amount_exact NOT BETWEEN -2147483648 AND 2147483647
      THEN 'amount beyond the 32-bit range'
  END AS reason
  FROM coerced
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

BANK_BALANCE_RECORDS_SQL = r"""
WITH b AS (""" + BANK_BALANCE_SQL + r""")
SELECT key, '{"count":' || count || ',"balance":' || balance || ',"time":"' || time || '"}' AS value FROM b
"""

DECODE_TRANSACTIONS_SQL = r"""
WITH tx AS (""" + _DECODED_SQL + r""")
SELECT key, "partition", "offset", CAST(amount_exact AS INTEGER) AS amount, ts AS time FROM tx
"""

BANK_BALANCE_CHANGELOG_SQL = r"""
WITH tx AS (""" + _DECODED_SQL + r"""),
run AS (
  SELECT "partition", "offset", key,
         count(*) OVER w AS count, sum(amount_exact) OVER w AS balance,
         greatest(max(epoch_us(ts) // 1000) OVER w, 0) AS ms
  FROM tx WHERE key IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT "partition", "offset", key, count::BIGINT AS count, balance::BIGINT AS balance,
       regexp_replace(strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '\.000Z$', 'Z') AS time
FROM run
"""

# The same decoding with every representable amount kept (no 32-bit range check).
_DECODED_ANY_AMOUNT_SQL = _DECODED_SQL.replace(
    "  AND amount_exact BETWEEN -2147483648 AND 2147483647\n", "  AND amount_exact IS NOT NULL\n")

BALANCE_FOLD_INT32_SQL = r"""
WITH tx AS (""" + _DECODED_ANY_AMOUNT_SQL + r"""),
agg AS (
  SELECT key, count(*)::HUGEINT AS n, sum(amount_exact)::HUGEINT AS s,
         greatest(max(epoch_us(ts) // 1000), 0) AS ms
  FROM tx WHERE key IS NOT NULL GROUP BY key
)
SELECT key,
       CAST(((n % 4294967296) + 4294967296) % 4294967296
            - CASE WHEN ((n % 4294967296) + 4294967296) % 4294967296 >= 2147483648 THEN 4294967296 ELSE 0 END
            AS INTEGER) AS count,
       CAST(((s % 4294967296) + 4294967296) % 4294967296
            - CASE WHEN ((s % 4294967296) + 4294967296) % 4294967296 >= 2147483648 THEN 4294967296 ELSE 0 END
            AS INTEGER) AS balance,
       regexp_replace(strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '\.000Z$', 'Z') AS time
FROM agg
"""

TRANSACTION_FAULT_COUNTS_SQL = r"""
SELECT reason, count(*)::BIGINT AS records FROM (""" + TRANSACTION_QUARANTINE_SQL + r""") GROUP BY reason
"""
