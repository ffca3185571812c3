"""Distinct clients over any span of days, from one small sketch per day.

Sketches can be merged without counting a client twice, so weekly and monthly
figures never read old log lines again.  With 2 to the power of 15 registers an
estimate is off by more than 2% about once in a thousand times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import access_log as ops
from linewise.session import new_work_path
from linewise.sources.tables import read_table

REGISTERS = 15


def add_client_sketches(lines: DataFrame, store: str) -> None:
    """Add the clients of newly delivered access lines to the sketches in ``store``.

    Adding lines again changes no estimate.
    """
    parsed = ops.parse_access_log(lines, on_error="drop").select("day", ops.client_of(F.col("line")).alias("client"))
    sketches = parsed.groupBy("day").agg(F.hll_sketch_agg("client", F.lit(REGISTERS)).alias("clients"))
    sketches.write.mode("append").parquet(store)


def distinct_clients(spark: SparkSession, store: str, first_day: dt.date, last_day: dt.date) -> int:
    """Estimated number of clients seen from ``first_day`` to ``last_day``."""
    span = spark.read.parquet(store).where(F.col("day").between(first_day, last_day))
    return span.agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("n")).first().n or 0


def rolling_clients(spark: SparkSession, store: str, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """``day`` and, for each span, ``clients_<span>`` seen in so many days up to that day, for days with any."""
    sketches = spark.read.parquet(store)
    counted = sketches.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))))
    counted = counted.select(F.date_add("day", F.col("later")).alias("day"), "later", "clients")
    counted = counted.join(sketches.select("day").distinct(), "day", "left_semi")
    return counted.groupBy("day").agg(*[
        F.expr(f"hll_sketch_estimate(hll_union_agg(clients) FILTER (WHERE later < {span}))").alias(f"clients_{span}")
        for span in spans])


def rolling_active_clients(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Clients active in the 7 and the 30 days up to each day of the access log."""
    store = store or new_work_path(spark, "client-sketches")
    add_client_sketches(read_table(spark, data_dir, "access_log"), store)
    return rolling_clients(spark, store)
