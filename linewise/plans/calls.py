"""Queries over the ``call_log`` table of call detail records.

Columns: ``file_name`` (``<switch>/cdr_<yyyyMMdd>.txt``, one switch-day per
file), ``line_no``, ``line`` and ``loaded_at``.  Unparsable lines are skipped,
as the call statistics job always did; ``call_rejects`` lists them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators import aggregates
from linewise.operators import calls as ops
from linewise.operators.clusters import standardized, with_segments
from linewise.operators.similar_sets import similar_sets
from linewise.plans.jobs import run_call_stats_job
from linewise.session import new_work_path
from linewise.sources.tables import read_table, table_path, write_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_log")


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_calls(_lines(spark, data_dir), on_error="drop")


def parse_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed caller, callee and duration of every parsable call record."""
    return _calls(spark, data_dir).select("file_name", "line_no", "caller", "callee", "duration")


def call_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call lines the parser skips, with reason 'field_count' or 'duration'."""
    return ops.call_rejects(_lines(spark, data_dir)).select("file_name", "line_no", "line", "reason")


def call_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call statistics job: calls and mean duration per directed pair."""
    return ops.call_pair_stats(_calls(spark, data_dir))


def call_pair_stats_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call statistics after dropping repeated deliveries of the same file line.

    Deliveries of a (file_name, line_no) hold the same line, so repeats are
    dropped after parsing, shuffling typed fields rather than raw lines.
    """
    calls = _calls(spark, data_dir).select("file_name", "line_no", "caller", "callee", "duration")
    return ops.call_pair_stats(calls.dropDuplicates(["file_name", "line_no"]))


def call_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call statistics job's text report, one key/value row per pair."""
    return ops.call_pair_report(_calls(spark, data_dir)).select("key", "value")


def format_call_report(stats: DataFrame) -> DataFrame:
    """Render exact (decimal) pair means as the report's key and value strings."""
    return ops.pair_report(stats, mean_col="mean", exact=True).select("key", "value")


def call_measure_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``[1.0, duration]`` per call record; three-field lines with a bad duration are skipped here."""
    calls = _calls(spark, data_dir)
    return ops.call_measure_vectors(calls).select("caller", "callee", "measures")


def _file_day() -> Column:
    """The day in a call file's name; null when that holds no real date."""
    digits = F.regexp_extract("file_name", r"^[^/]+/cdr_([0-9]{8})\.txt\z", 1)
    return F.concat_ws("-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)).try_cast("date")


def caller_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller and day of the call file: calls, distinct callees and total duration.

    The day comes from the file name and is null when that holds no real date.
    """
    return _calls(spark, data_dir).groupBy("caller", _file_day().alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("callee").alias("callees"),
        F.sum("duration").alias("total_duration"),
    )


def caller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller: outgoing calls, distinct callees, total and mean duration."""
    return (
        _calls(spark, data_dir)
        .groupBy("caller")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.countDistinct("callee").alias("callees"),
            F.sum("duration").alias("total_duration"),
        )
        .withColumn("avg_duration", F.col("total_duration") / F.col("calls"))
    )


def callee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per callee: incoming calls, distinct callers and mean duration."""
    return _calls(spark, data_dir).groupBy("callee").agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("caller").alias("callers"),
        F.avg("duration").alias("avg_duration"),
    )


def reciprocal_call_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct subscribers calling each other, with calls each way (a < b).

    One aggregation keyed on the unordered pair counts both directions at
    once, so the calls are read and shuffled a single time.
    """
    calls = _calls(spark, data_dir).where(F.col("caller") != F.col("callee"))
    a, b = F.least("caller", "callee"), F.greatest("caller", "callee")
    both = calls.groupBy(a.alias("a"), b.alias("b")).agg(
        F.count(F.when(F.col("caller") < F.col("callee"), True)).alias("calls_ab"),
        F.count(F.when(F.col("caller") > F.col("callee"), True)).alias("calls_ba"),
    )
    return both.where((F.col("calls_ab") > 0) & (F.col("calls_ba") > 0))


def daily_call_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial summaries per call file and directed pair: count and total duration."""
    return aggregates.count_sum_by(
        _calls(spark, data_dir), ["file_name", "caller", "callee"], "duration", n="n", total="total_duration"
    )


def store_daily_call_summaries(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the per-file pair summaries as a table partitioned by call file, and read it back.

    Each call file is one switch-day, so a day's summaries can be replaced
    or merged on their own; re-running replaces only the files present.
    """
    target = target or new_work_path(spark, "daily-call-summaries")
    write_table(daily_call_summaries(spark, data_dir), target, partition_by=["file_name"])
    stored = spark.read.parquet(target)
    return stored.select("file_name", "caller", "callee", "n", "total_duration")


def merge_call_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pair calls and means merged from the per-file summaries, dividing only at the end."""
    merged = aggregates.merge_count_sum(
        daily_call_summaries(spark, data_dir),
        ["caller", "callee"],
        n="n",
        total="total_duration",
        mean="avg_duration",
    )
    return merged.select("caller", "callee", F.col("n").alias("calls"), "total_duration", "avg_duration")


#: Tasks that share the calls of one pair.
SALTS = 32


def duration_outliers(spark: SparkSession, data_dir: str, min_calls: int = 5,
                      threshold: float = 3.0) -> DataFrame:
    """Calls more than ``threshold`` population standard deviations from their pair's mean.

    Pair statistics are aggregated first (partial aggregation absorbs hot
    pairs).  Joining them back deals each pair's calls over ``SALTS`` tasks,
    with a copy of its statistics for each, so no pair is gathered in one.
    """
    calls = _calls(spark, data_dir).where(~F.isnan("duration") & (F.abs("duration") != float("inf")))
    stats = (
        calls.groupBy("caller", "callee")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("duration").alias("_m"), F.stddev_pop("duration").alias("_sd"))
        .where((F.col("_n") >= min_calls) & (F.col("_sd") > 0))
    )
    z = (F.col("duration") - F.col("_m")) / F.col("_sd")
    salt = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(SALTS)).cast("int")
    copies = stats.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (
        calls.withColumn("_salt", salt).join(copies, ["caller", "callee", "_salt"])
        .where(F.abs(F.col("duration") - F.col("_m")) > threshold * F.col("_sd"))
        .select("file_name", "line_no", "caller", "callee", "duration", z.alias("z"))
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile duration per caller from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded summary per caller in each task; the
    rank error is at most ``1/accuracy``.
    """
    calls = _calls(spark, data_dir).where(~F.isnan("duration") & (F.abs("duration") != float("inf")))
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return calls.groupBy("caller").agg(q.alias("_q")).select(
        "caller", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def flagship_entry(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the call statistics job end to end over ``call_log``.

    Writes the text report to ``output_path`` (a new folder under the shared
    checkpoint folder when omitted; an existing folder is refused) and
    returns the typed statistics.
    """
    if output_path is None:
        output_path = new_work_path(spark, "call-report")
    return run_call_stats_job(spark, table_path(data_dir, "call_log"), output_path)


def call_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per caller and power-of-ten duration bucket, for duration distribution reports.

    ``bucket`` is floor(log10(duration)): 0 for 1 to 10 seconds, 1 for 10 to
    100, -1 for 0.1 to 1, and so on.  Only finite positive durations count.
    """
    calls = _calls(spark, data_dir).where(
        (F.col("duration") > 0) & ~F.isnan("duration") & (F.col("duration") != float("inf"))
    )
    return calls.groupBy("caller", F.floor(F.log10("duration")).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("total_duration")
    )


def caller_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Callers in ``k`` segments alike in number of calls, number of contacts and call length.

    The three are compared by the logarithm of one more than each, on a common
    scale.  Calls whose duration is negative, infinite or no number don't count.
    """
    finite = (F.col("duration") >= 0) & ~F.isnan("duration") & (F.col("duration") != float("inf"))
    callers = _calls(spark, data_dir).where(finite).groupBy("caller").agg(
        F.count(F.lit(1)).alias("calls"), F.countDistinct("callee").alias("callees"),
        F.avg("duration").alias("mean_duration"))
    features = {"_calls": F.log1p("calls"), "_callees": F.log1p("callees"), "_length": F.log1p("mean_duration")}
    # Stored once, so that the scale and the rows it applies to come from the same sums.
    path = new_work_path(spark, "caller-features")
    callers.withColumns(features).write.parquet(path)
    scaled = standardized(spark.read.parquet(path), list(features))
    return with_segments(scaled, list(features), k).select("caller", "calls", "callees", "mean_duration", "segment")


def similar_callers(spark: SparkSession, data_dir: str, least_contacts: int = 5,
                    similarity: float = 0.5) -> DataFrame:
    """Pairs of callers who call largely the same people, such as one subscriber under two numbers.

    Contacts are the distinct callees other than the caller; callers with
    fewer than ``least_contacts`` are left out.
    """
    contacts = _calls(spark, data_dir).where(F.col("caller") != F.col("callee"))
    pairs = similar_sets(contacts, "caller", "callee", least_contacts, similarity)
    return pairs.withColumnsRenamed({"a": "caller_a", "b": "caller_b"})


def caller_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the callers who began in a week still call so many weeks later, and their share.

    Weeks start on Monday.  A caller begins in the week of the earliest call
    file with a real date that holds one of its calls.
    """
    day = _file_day()
    week = F.date_sub(day, F.weekday(day)).alias("week")
    weeks = _calls(spark, data_dir).select("caller", week).where("week IS NOT NULL").distinct()
    first = F.min("week").over(Window.partitionBy("caller")).alias("first_week")
    counts = weeks.select(first, "week").groupBy(
        "first_week", (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count(F.lit(1)).alias("callers"))
    # All of them call in their first week.
    began = F.max("callers").over(Window.partitionBy("first_week"))
    return counts.withColumn("share", F.col("callers") / began)
