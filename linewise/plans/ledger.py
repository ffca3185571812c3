"""Queries over the ``ledger_lines`` table of wallet export lines.

Columns: ``wallet_id``, ``file_name`` (``wallet-<id>/<period>.csv``),
``line_no``, ``line`` and ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.text import clean_line
from linewise.operators import ledger as ops
from linewise.sources.tables import read_table

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_lines")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_ledger(_lines(spark, data_dir), on_error="drop")


def parse_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month of year and signed amount of every readable ledger line."""
    return _ledger(spark, data_dir).select("wallet_id", "file_name", "line_no", "month", "amount")


def ledger_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: ledger lines with a comma that cannot be parsed."""
    return ops.ledger_rejects(_lines(spark, data_dir)).select("wallet_id", "file_name", "line_no", "line")


def wallet_memo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wallet and memo text: entries, money spent and money received.

    The memo is all that follows the second comma.  Of repeated deliveries of
    a line only the first counts, one without a delivery time before others.
    """
    first = _lines(spark, data_dir).groupBy("file_name", "line_no").agg(
        F.min(F.struct("loaded_at", "wallet_id", "line")).alias("first")).select("file_name", "line_no", "first.*")
    amount = F.col("amount").cast("bigint")
    memo = F.regexp_extract(clean_line(F.col("line")), r"(?s)^[^,]*,[^,]*,(.*)\z", 1)
    return ops.parse_ledger(first, on_error="drop").groupBy("wallet_id", memo.alias("memo")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.greatest(-amount, F.lit(0))).alias("spent"),
        F.sum(F.greatest(amount, F.lit(0))).alias("received"),
    )


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wallet job: exact signed total per month of year, all years together."""
    return ops.monthly_totals(_ledger(spark, data_dir))


def monthly_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and entry counts per year (characters 1-4 of the date) and month."""
    ledger = _ledger(spark, data_dir).withColumn("year", F.substring("date_text", 1, 4))
    return ledger.groupBy("year", "month").agg(
        F.sum(F.col("amount").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("entries")
    )


def wallet_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and entry counts per wallet and month of year."""
    return _ledger(spark, data_dir).groupBy("wallet_id", "month").agg(
        F.sum(F.col("amount").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("entries")
    )


def wallet_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wallet and real calendar date: the day's net amount and the running balance.

    Amounts are summed per (wallet, date) first, so the running-sum window
    sees at most one row per wallet and date, however many lines a wallet has.
    """
    ledger = _ledger(spark, data_dir)
    entry_date = F.when(F.col("date_text").rlike(ISO_DATE_TEXT), F.try_to_date("date_text", "yyyy-MM-dd"))
    daily = (
        ledger.withColumn("entry_date", entry_date)
        .where(F.col("entry_date").isNotNull())
        .groupBy("wallet_id", "entry_date")
        .agg(F.sum(F.col("amount").cast("bigint")).alias("day_total"))
    )
    w = Window.partitionBy("wallet_id").orderBy("entry_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum("day_total").over(w))


def ledger_overflow_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose total a 32-bit accumulator would wrap, with the true and wrapped values."""
    totals = monthly_totals(spark, data_dir).withColumn("wrapped", ops.wrap_int32(F.col("total")))
    return totals.where(F.col("wrapped") != F.col("total")).select("month", "total", "wrapped")


def wallet_daily_outflow_spikes(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Days on which a wallet spends more than ``factor`` times its median daily spending.

    Spending is the sum of a day's negative amounts, as a positive number;
    only real calendar dates and days with spending count.  The median is
    exact and per wallet; a wallet has at most one row per calendar day, so
    each median works on a bounded group however many lines the wallet has.
    """
    ledger = _ledger(spark, data_dir)
    entry_date = F.when(F.col("date_text").rlike(ISO_DATE_TEXT), F.try_to_date("date_text", "yyyy-MM-dd"))
    spend = (
        ledger.withColumn("entry_date", entry_date)
        .where(F.col("entry_date").isNotNull() & (F.col("amount") < 0))
        .groupBy("wallet_id", "entry_date")
        .agg((-F.sum(F.col("amount").cast("bigint"))).alias("spend"))
    )
    medians = spend.groupBy("wallet_id").agg(F.percentile("spend", 0.5).alias("median_spend"))
    return spend.join(medians, "wallet_id").where(F.col("spend") > factor * F.col("median_spend")).select(
        "wallet_id", "entry_date", "spend", "median_spend"
    )

