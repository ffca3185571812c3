"""A copy of the access log for outsiders: who visited is hidden, what was visited isn't.

Clients get pseudonyms by a keyed hash (HMAC with SHA-256).  Without the key
nobody can compute one, so trying all addresses finds no client; whoever keeps
the key can give later copies the same pseudonyms.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import access_log as ops
from linewise.session import new_work_path
from linewise.sources.tables import read_table


def pseudonym(key: bytes) -> Callable[[Column], Column]:
    """A function of names that only ``key`` determines.

    Built-in functions would show the key in query plans, which Spark logs.
    """
    if len(key) < 16:
        raise ValueError("the key needs at least 16 bytes, or it could be guessed")

    @F.pandas_udf("string")
    def hashed(names: pd.Series) -> pd.Series:
        return names.map(lambda name: hmac.new(key, name.encode(), hashlib.sha256).hexdigest(), na_action="ignore")
    return hashed


def write_shareable_log(lines: DataFrame, key: bytes, target: str) -> int:
    """Write the shareable copy of ``lines`` to a new folder; returns how many were withheld.

    Every readable line is one row, repeats included.  Client addresses become
    pseudonyms; user names, query strings, referrers and user agents are left
    out.  Empty and unreadable lines are withheld, since an address may stand
    anywhere in them.  ``key`` is stored nowhere.
    """
    parsed = ops.parse_access_log(lines, "drop", "combined")
    page = F.substring_index(ops.request_target(F.col("request")), "?", 1)
    parsed.select(
        "file_name", "line_no", pseudonym(key)(ops.client_of(F.col("line"))).alias("client"),
        F.col("time").alias("log_time"), page.alias("page"), "status",
    ).write.mode("errorifexists").parquet(target)
    return lines.count() - lines.sparkSession.read.parquet(target).count()


def shareable_access_log(spark: SparkSession, data_dir: str, key: bytes | None = None,
                         target: str | None = None) -> DataFrame:
    """The ``access_log`` table's shareable copy; without a ``key``, its pseudonyms are for this copy alone."""
    target = target or new_work_path(spark, "shareable-log")
    write_shareable_log(read_table(spark, data_dir, "access_log"), key or secrets.token_bytes(32), target)
    return spark.read.parquet(target)
