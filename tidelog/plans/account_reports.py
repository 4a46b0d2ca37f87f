"""Reports on accounts from the transaction log: daily statements, resent transactions, overdrafts
and unusual amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.times import utc_day
from tidelog.operators.bad_records import QUARANTINE, good_records
from tidelog.operators.running import balanced_time_chunks, running_totals
from tidelog.plans.bank_balance import checked_transactions, decode_transactions, transaction_log
from tidelog.session import cut_lineage
from tidelog.sources.records import COORDINATES


def account_statements(tx: DataFrame) -> DataFrame:
    """``(key, day, opening, credits, debits, closing)`` for every account and UTC day with a
    transaction, from decoded transactions.

    A transaction belongs to the day of its own time, however late it arrived. Days are summed
    first, map-side, so the running balance of the busiest account orders days, not transactions.
    """
    amount = F.col("amount").cast("bigint")
    days = (tx.where(F.col("key").isNotNull()).groupBy("key", utc_day(F.col("time")).alias("day"))
            .agg(F.sum(F.greatest(amount, F.lit(0))).alias("credits"), F.sum(F.least(amount, F.lit(0))).alias("debits")))
    until = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("credits") + F.col("debits")).over(until)
    return days.withColumn("closing", closing).select(
        "key", "day", (F.col("closing") - F.col("credits") - F.col("debits")).alias("opening"),
        "credits", "debits", "closing")


def resent_transactions(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """Accounts with transactions that a producer's retries put into the log again:
    ``(key, resent, surplus, balance)``.

    Records with equal key and value are one transaction. ``resent`` counts the records beyond
    the first of each, ``surplus`` is the sum of their amounts and ``balance`` counts every
    transaction once. Values are compared by their SHA-256, so no payload is shuffled.
    """
    good = good_records(checked_transactions(records), on_error).where(F.col("key").isNotNull())
    sent = good.select("key", *COORDINATES, "amount", F.unhex(F.sha2("value", 256)).alias("digest"))
    transactions = (sent.dropDuplicates([*COORDINATES, "key"]).groupBy("key", "digest")
                    .agg((F.count("*") - 1).alias("again"), F.max("amount").cast("bigint").alias("amount")))
    totals = transactions.groupBy("key").agg(
        F.sum("again").alias("resent"), F.sum(F.col("again") * F.col("amount")).alias("surplus"),
        F.sum("amount").alias("balance"))
    return totals.where(F.col("resent") > 0)


def overdrafts(tx: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """``(key, overdrawn_from, overdrawn_until, lowest)`` for every unbroken period in which an
    account's balance was below zero, from decoded transactions. ``overdrawn_until`` is null while
    the account is still overdrawn.

    Transactions count from their own time on, however late they arrived, and those of one moment
    count together. Balances, and the numbers of the periods, are running totals over chunks of
    about ``chunk_rows`` moments, so the busiest account is spread over many tasks.
    """
    moments = cut_lineage(tx.where(F.col("key").isNotNull()).groupBy("key", "time")
                          .agg(F.sum(F.col("amount").cast("bigint")).alias("change")))
    chunked = balanced_time_chunks(moments, chunk_rows, "time", "part")(moments)
    balances = running_totals(chunked, ["key"], ["time"], F.col("part"), sums={"balance": F.col("change")})
    is_under, was_under = F.col("balance") < 0, F.col("balance") - F.col("change") < 0
    numbered = running_totals(balances.where(is_under | was_under), ["key"], ["time"], F.col("part"),
                              sums={"period": (is_under & ~was_under).cast("bigint")})
    return numbered.groupBy("key", "period").agg(
        F.min("time").alias("overdrawn_from"), F.min(F.when(~is_under, F.col("time"))).alias("overdrawn_until"),
        F.min("balance").alias("lowest")).drop("period")


def unusual_transactions(tx: DataFrame, fence: int = 3, chunk_amounts: int = 1 << 17) -> DataFrame:
    """``(partition, offset, key, amount, lower, upper)`` for every decoded transaction whose amount lies
    more than ``fence`` times the middle half's spread outside of that half of its account's amounts.

    Quartiles are exact. Equal amounts are counted first, and the running counts are taken over chunks
    of ``chunk_amounts`` successive amounts, so the busiest account is spread over many tasks.
    """
    tx = cut_lineage(tx.where(F.col("key").isNotNull()))
    amounts = cut_lineage(tx.groupBy("key", "amount").agg(F.count("*").alias("times")))
    totals = amounts.groupBy("key").agg(F.sum("times").alias("n"))
    ranked = running_totals(amounts, ["key"], ["amount"], F.floor(F.col("amount") / chunk_amounts),
                            sums={"up_to": F.col("times")}, checkpoint=False).join(totals, "key")
    quartile = lambda part: F.min(F.when(4 * F.col("up_to") >= part * F.col("n"), F.col("amount"))).cast("bigint")
    spread = F.col("q3") - F.col("q1")
    limits = ranked.groupBy("key").agg(quartile(1).alias("q1"), quartile(3).alias("q3")).select(
        "key", (F.col("q1") - fence * spread).alias("lower"), (F.col("q3") + fence * spread).alias("upper"))
    outside = amounts.join(limits, "key").where((F.col("amount") < F.col("lower")) | (F.col("amount") > F.col("upper")))
    return tx.join(outside, ["key", "amount"]).select("partition", "offset", "key", "amount", "lower", "upper")


def account_statements_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return account_statements(decode_transactions(transaction_log(spark, data_dir), on_error))


def resent_transactions_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return resent_transactions(transaction_log(spark, data_dir), on_error)


def overdrafts_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return overdrafts(decode_transactions(transaction_log(spark, data_dir), on_error))


def unusual_transactions_job(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return unusual_transactions(decode_transactions(transaction_log(spark, data_dir), on_error))
