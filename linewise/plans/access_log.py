"""Queries over the ``access_log`` table.

Columns: ``file_name`` (``<host>/access-<yyyyMMddHH>.log``), ``line_no``,
``line`` (the raw line) and ``loaded_at`` (delivery time, null for unstamped
backfill).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.text import clean_line, java_split, java_trim
from linewise.operators import access_log as ops
from linewise.operators.aggregates import count_by
from linewise.operators.selection import exact_quantiles
from linewise.sources.tables import read_table

SESSION_GAP = "INTERVAL 30 MINUTES"

#: Host, year, month, day and hour of a log file's name.
LOG_FILE_NAME = r"^([^/]+)/access-([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})\.log\z"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_access_log(_lines(spark, data_dir), on_error="drop")


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed day, status and request of every readable access line."""
    return _parsed(spark, data_dir).select("file_name", "line_no", "day", "status", "request")


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: non-empty access lines without a valid time or request."""
    return ops.access_log_rejects(_lines(spark, data_dir)).select("file_name", "line_no", "line")


def request_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path segments of each parsed request after stripping GET/POST and HTTP/1.1."""
    return ops.request_segments(_parsed(spark, data_dir)).select(
        "file_name", "line_no", "day", "status", "segments"
    )


def access_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log job: daily non-404 hits per last three segments of four-segment paths."""
    return ops.access_log_counts(_lines(spark, data_dir), on_error="drop")


def access_log_counts_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log job reading combined-format lines (request and status from the first quoted field)."""
    return ops.access_log_counts(_lines(spark, data_dir), on_error="drop", log_format="combined")


def access_log_counts_all_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log job with every method and protocol in the logs stripped."""
    return ops.access_log_counts(
        _lines(spark, data_dir), on_error="drop", methods=ops.ALL_METHODS, protocols=ops.ALL_PROTOCOLS
    )


def access_log_counts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log job after dropping repeated deliveries of the same file line.

    All deliveries of a (file_name, line_no) hold the same line, so lines are
    parsed and filtered first and only the counted rows' keys and path
    segments are shuffled to drop the repeats, never the raw lines.
    """
    segmented = ops.request_segments(_parsed(spark, data_dir))
    counted = segmented.where((F.size("segments") == 4) & (F.col("status") != "404")).select(
        "file_name", "line_no", "day",
        *[F.get(F.col("segments"), i).alias(f"seg{i}") for i in range(1, 4)],
    )
    once = counted.dropDuplicates(["file_name", "line_no"])
    return once.groupBy("day", "seg1", "seg2", "seg3").agg(F.count(F.lit(1)).alias("hits"))


def file_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file partial path counts, as each file's own run of the log job would store them."""
    segmented = ops.request_segments(_parsed(spark, data_dir))
    counts = segmented.where((F.size("segments") == 4) & (F.col("status") != "404"))
    return counts.groupBy(
        "file_name",
        "day",
        F.get(F.col("segments"), 1).alias("seg1"),
        F.get(F.col("segments"), 2).alias("seg2"),
        F.get(F.col("segments"), 3).alias("seg3"),
    ).agg(F.count(F.lit(1)).alias("hits"))


def merge_path_counts(partials: DataFrame) -> DataFrame:
    """Merge stored partial path counts into day and path totals, as a combiner would."""
    return partials.groupBy("day", "seg1", "seg2", "seg3").agg(F.sum("hits").alias("hits"))


def merge_daily_access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and path hits merged from per-file count tables, without re-reading lines."""
    return merge_path_counts(file_path_counts(spark, data_dir))


def hits_by_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable access lines per day and exact status string."""
    return _parsed(spark, data_dir).groupBy("day", "status").agg(F.count(F.lit(1)).alias("hits"))


def hits_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable lines per client address with first and last day seen."""
    parsed = _parsed(spark, data_dir).withColumn("client", ops.client_of(F.col("line")))
    return parsed.groupBy("client").agg(
        F.count(F.lit(1)).alias("hits"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def _bytes_sent(line: Column) -> Column:
    after = java_trim(F.substring_index(clean_line(line), '"', -1))
    token = F.get(java_split(after, " "), 1)
    return F.when(token.rlike(r"^[0-9]+\z"), token.try_cast("bigint"))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: readable requests, 5xx server errors, bytes sent and rows without a byte count."""
    parsed = _parsed(spark, data_dir).withColumn("bytes", _bytes_sent(F.col("line")))
    server_error = (F.length("status") == 3) & F.col("status").startswith("5")
    return parsed.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(server_error, True)).alias("server_errors"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes_total"),
        F.count(F.when(F.col("bytes").isNull(), True)).alias("bytes_missing"),
    )


def distinct_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct client addresses per day."""
    parsed = _parsed(spark, data_dir).withColumn("client", ops.client_of(F.col("line")))
    return parsed.groupBy("day").agg(F.countDistinct("client").alias("clients"))


def approx_distinct_clients_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per day (relative standard error ``rsd``).

    Each task keeps one fixed-size sketch per day instead of shuffling every
    (day, client) pair; with ``rsd=0.01`` a 5% error is five standard errors.
    """
    parsed = _parsed(spark, data_dir).withColumn("client", ops.client_of(F.col("line")))
    return parsed.groupBy("day").agg(F.approx_count_distinct("client", rsd).alias("clients_est"))


def hourly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable lines per day and hour as written in the log."""
    parsed = _parsed(spark, data_dir)
    return parsed.groupBy("day", F.hour("time").alias("hour")).agg(F.count(F.lit(1)).alias("hits"))


def top_paths_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-hit paths of each day from the log job's counts.

    Ties break on the segments in code-point order.  Spark pushes the rank
    limit below the shuffle, so each task forwards at most ``k`` rows per day.
    """
    counts = access_log_counts(spark, data_dir)
    w = Window.partitionBy("day").orderBy(F.desc("hits"), "seg1", "seg2", "seg3")
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "seg1", "seg2", "seg3", "hits")


def approx_path_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hits per three-segment path over all days.

    The daily counts are already aggregated, so summing them over days is a
    small partial aggregation; the result is exact, which meets any error
    bound a sketch would give at no extra scan.
    """
    counts = access_log_counts(spark, data_dir)
    return counts.groupBy("seg1", "seg2", "seg3").agg(F.sum("hits").alias("hits_est"))


def sampled_access_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                         seed: int = 20170301) -> DataFrame:
    """A reproducible Bernoulli sample of access rows; each row is kept with probability ``fraction``.

    A hash of the seed and the row's place in its file decides, so the same
    files give the same rows however the scan is split.
    """
    steps = 1 << 40
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(steps))
    return read_table(spark, data_dir, "access_log").where(draw < int(fraction * steps)).select(
        "file_name", "line_no", "line", "loaded_at"
    )


def reject_rates_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per access file: rows delivered, parsed, empty and rejected, in one pass."""
    df = ops.with_access_fields(_lines(spark, data_dir))
    empty = F.col("_empty")
    return df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~empty & F.col("_ok"), True)).alias("parsed"),
        F.count(F.when(empty, True)).alias("empty"),
        F.count(F.when(~empty & ~F.col("_ok"), True)).alias("rejected"),
    )


def delivery_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per access file: the hour it covers, first and last delivery, and the first delivery's lag.

    ``file_hour`` is the end of the local (+08:00) hour named in the file,
    as an instant; ``lag_seconds`` is rounded down.
    """
    per_file = _lines(spark, data_dir).groupBy("file_name").agg(
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.count(F.when(F.col("loaded_at").isNull(), True)).alias("unstamped"),
    ).where(F.col("first_loaded").isNotNull())
    digits = F.regexp_extract("file_name", r"access-([0-9]{10})", 1)
    hour_start = F.make_timestamp(
        digits.substr(1, 4).cast("int"),
        digits.substr(5, 2).cast("int"),
        digits.substr(7, 2).cast("int"),
        digits.substr(9, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit("+08:00"),
    )
    file_hour = hour_start + F.expr("INTERVAL 1 HOUR")
    lag = F.floor((F.unix_micros("first_loaded") - F.unix_micros("file_hour")) / F.lit(1_000_000))
    return per_file.withColumn("file_hour", file_hour).select(
        "file_name", "file_hour", "first_loaded", "last_loaded", lag.cast("bigint").alias("lag_seconds"),
        "unstamped",
    )


def file_host() -> Column:
    """The host in a log file's name; empty if the name has another form."""
    return F.regexp_extract("file_name", LOG_FILE_NAME, 1)


def file_hour_text() -> Column:
    """The local hour in a log file's name, written as a time."""
    year, month, day, hour = (F.regexp_extract("file_name", LOG_FILE_NAME, group) for group in range(2, 6))
    return F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), hour, F.lit(":00:00"))


def missing_log_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: each stretch of hours without a log file between its first and its last one.

    Hours are local, as written in the file names; names without a real hour are left out.
    """
    covered = _lines(spark, data_dir).select("file_name").distinct().select(
        file_host().alias("host"), file_hour_text().try_cast("timestamp_ntz").alias("hour")).where("hour IS NOT NULL")
    before = F.lag("hour").over(Window.partitionBy("host").orderBy("hour"))
    return covered.withColumn("before", before).where("hour > before + INTERVAL 1 HOUR").selectExpr(
        "host", "before + INTERVAL 1 HOUR AS first_hour", "hour - INTERVAL 1 HOUR AS last_hour",
        "CAST(CAST(hour - before AS INTERVAL HOUR) AS BIGINT) - 1 AS hours")


def late_delivering_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: its files, those first delivered over an hour late, their share, and the host's rank by it.

    Files whose name holds no real hour, or with a line of unknown delivery
    time, are left out.  Ranks come from the number of hosts per distinct
    share, so only those few numbers are put in one order.
    """
    start = F.concat(file_hour_text(), F.lit("+08:00"))
    files = (
        _lines(spark, data_dir).groupBy("file_name")
        .agg(F.min("loaded_at").alias("first_loaded"), F.count_if(F.col("loaded_at").isNull()).alias("unstamped"))
        .select(file_host().alias("host"), start.try_cast("timestamp").alias("start"),
                "first_loaded", "unstamped")
        .where("start IS NOT NULL AND unstamped = 0")
    )
    hosts = files.groupBy("host").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("first_loaded") > F.col("start") + F.expr("INTERVAL 2 HOURS")).alias("late_files"),
    ).withColumn("late_share", F.col("late_files") / F.col("files"))
    later = Window.orderBy(F.desc("late_share")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = count_by(hosts, ["late_share"], "hosts").select(
        "late_share", (F.coalesce(F.sum("hosts").over(later), F.lit(0)) + 1).cast("int").alias("rank"))
    return hosts.join(ranks, "late_share").select("host", "files", "late_files", "late_share", "rank")


def sort_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests in total order of day, status, request, file and line."""
    return _parsed(spark, data_dir).select("day", "status", "request", "file_name", "line_no").orderBy(
        "day", "status", "request", "file_name", "line_no"
    )


def client_request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per client: runs of requests with gaps of at most 30 minutes in log time.

    Built in two levels so that a client holding a large share of all rows is
    never sorted in one task: rows are first cut into sessions inside
    (client, day, hour) groups, then those local sessions, of which a client
    has at most one per half hour of its time span, are chained in start
    order: a local session continues the previous one when it starts within
    30 minutes of the latest end so far.
    """
    parsed = _parsed(spark, data_dir).select(
        "file_name", "line_no", ops.client_of(F.col("line")).alias("client"), F.col("time").alias("t")
    ).dropDuplicates(["file_name", "line_no"])
    gap = F.expr(SESSION_GAP)
    by_hour = Window.partitionBy("client", "_day", "_hour").orderBy("t")
    local = (
        parsed.withColumns({"_day": F.to_date("t"), "_hour": F.hour("t")})
        .withColumn("prev", F.lag("t").over(by_hour))
        .withColumn("starts", F.when(F.col("prev").isNull() | (F.col("t") > F.col("prev") + gap), 1).otherwise(0))
        .withColumn("local_id", F.sum("starts").over(by_hour.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("client", "_day", "_hour", "local_id")
        .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("n"))
    )
    by_client = Window.partitionBy("client").orderBy("start")
    chained = (
        local.withColumn("prev_end", F.max("end").over(by_client.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn(
            "session_start",
            F.when(F.col("prev_end").isNull() | (F.col("start") > F.col("prev_end") + gap), F.col("start")),
        )
        .withColumn(
            "session_start",
            F.max("session_start").over(by_client.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    return chained.groupBy("client", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("n").alias("requests")
    )


def status_class_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable lines per day and status class: '1xx'..'5xx' for three-digit statuses, else 'other'."""
    status = F.col("status")
    klass = F.when(status.rlike(r"^[1-5][0-9][0-9]\z"), F.concat(F.substring(status, 1, 1), F.lit("xx")))
    parsed = _parsed(spark, data_dir).withColumn("status_class", F.coalesce(klass, F.lit("other")))
    return parsed.groupBy("day", "status_class").agg(F.count(F.lit(1)).alias("hits"))


def path_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path counted by the log job (last three of four segments, not 404): hits and bytes sent.

    ``bytes_total`` sums the byte counts that are plain digits; ``bytes_missing``
    counts rows without one.
    """
    segmented = ops.request_segments(_parsed(spark, data_dir).withColumn("bytes", _bytes_sent(F.col("line"))))
    counted = segmented.where((F.size("segments") == 4) & (F.col("status") != "404"))
    return counted.groupBy(
        F.get(F.col("segments"), 1).alias("seg1"),
        F.get(F.col("segments"), 2).alias("seg2"),
        F.get(F.col("segments"), 3).alias("seg3"),
    ).agg(
        F.count(F.lit(1)).alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes_total"),
        F.count(F.when(F.col("bytes").isNull(), True)).alias("bytes_missing"),
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that link to addresses answered with 404, from combined-format lines.

    Per referrer and requested path: hits, and the first and last day of them.
    Lines without a referrer field, or with ``-`` in it, name no page to mend.
    """
    missing = ops.parse_access_log(_lines(spark, data_dir), "drop", "combined").where("status = '404'")
    return (
        missing.select("day", ops.referrer_of(F.col("line")).alias("referrer"),
                       ops.request_target(F.col("request")).alias("path"))
        .where(~F.col("referrer").isin("", "-"))
        .groupBy("referrer", "path")
        .agg(F.count(F.lit(1)).alias("hits"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )


def _page() -> Column:
    """The requested path without its query."""
    return F.substring_index(ops.request_target(F.col("request")), "?", 1)


def _first_requests(spark: SparkSession, data_dir: str, *fields: Column) -> DataFrame:
    """``fields`` of combined-format lines, for each file line's first delivery only, if that is readable."""
    return (
        ops.with_access_fields(_lines(spark, data_dir), "combined")
        # Nulls come first in the order of structs, and so do unstamped deliveries.
        .select("file_name", "line_no",
                F.struct("loaded_at", F.when(F.col("_ok"), F.struct(*fields)).alias("r")).alias("delivery"))
        .groupBy("file_name", "line_no").agg(F.min("delivery").alias("first"))
        .where("first.r IS NOT NULL").select("first.r.*")
    )


def page_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its responses of known size, and the exact median and 95th percentile of bytes sent."""
    sizes = _first_requests(spark, data_dir, _page().alias("page"), ops.response_size(F.col("line")).alias("size"))
    return exact_quantiles(sizes, "page", "size", {"median_bytes": 50, "p95_bytes": 95}, n="responses")


def page_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one page is requested right after another by the same client, within 30 minutes.

    Pages are request paths without their query.  Of repeated deliveries of a
    file line only the first counts, readable or not.  Steps are found inside
    each client's hours and then between the last request of one hour and the
    first of the next, so a client with a large share of all rows is never
    sorted in one task.
    """
    requests = _first_requests(
        spark, data_dir, F.col("time").alias("t"), F.col("file_name"), F.col("line_no"),
        ops.client_of(F.col("line")).alias("client"), _page().alias("page"),
    ).select("client", F.date_trunc("hour", "t").alias("hour"), F.struct("t", "file_name", "line_no", "page").alias("r"))

    def steps(rows: DataFrame, before: Column, to: str) -> DataFrame:
        paired = rows.withColumn("_before", before)
        near = F.col(f"{to}.t") <= F.col("_before.t") + F.expr(SESSION_GAP)
        return paired.where(near).select("client", F.col("_before.page").alias("from_page"),
                                         F.col(f"{to}.page").alias("to_page"))

    within = steps(requests, F.lag("r").over(Window.partitionBy("client", "hour").orderBy("r")), "r")
    hours = requests.groupBy("client", "hour").agg(F.min("r").alias("first"), F.max("r").alias("last"))
    between = steps(hours, F.lag("last").over(Window.partitionBy("client").orderBy("hour")), "first")
    return (
        within.unionByName(between).groupBy("from_page", "to_page", "client").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("from_page", "to_page").agg(F.sum("n").alias("steps"), F.count(F.lit(1)).alias("clients"))
    )


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's requests, the most within any 60 seconds, and when such a span first began.

    Of repeated deliveries of a file line only the first counts.  Requests are
    counted per second, then each hour is searched on its own, together with
    the first seconds of the next one.  So a client with a large share of all
    rows is spread over tasks.
    """
    per_second = _first_requests(
        spark, data_dir, ops.client_of(F.col("line")).alias("client"), F.col("time").alias("t")
    ).groupBy("client", "t").agg(F.count(F.lit(1)).alias("n"))
    second = F.minute("t") * 60 + F.second("t")
    before = F.col("t") - F.expr("INTERVAL 1 HOUR")
    own = F.struct(F.to_date("t").alias("day"), F.hour("t").alias("hour"), second.alias("second"))
    next_hours = F.when(second < 59, F.struct(
        F.to_date(before).alias("day"), F.hour(before).alias("hour"), (second + 3600).alias("second")))
    span = Window.partitionBy("client", "day", "hour").orderBy("second").rangeBetween(0, 59)
    counted = (
        per_second.select("client", "t", "n", F.inline(F.array_compact(F.array(own, next_hours))))
        .withColumn("within", F.sum("n").over(span)).where("second < 3600")
    )
    peaks = counted.groupBy("client", "within").agg(F.sum("n").alias("n"), F.min("t").alias("t"))
    return peaks.groupBy("client").agg(
        F.sum("n").alias("requests"), F.max("within").alias("peak"), F.max_by("t", "within").alias("peak_start"))
