"""Structured Streaming jobs over tables that grow by appended Parquet files.

Every job reads its source with ``readStream`` (new files are new data), keeps its progress and
state in a checkpoint folder, and resumes from it after a stop: no row is lost or counted
twice. Keyed results are upserted into a ``KeyedTable``; row results are appended to a Parquet
folder through the exactly-once file sink. ``run_until_caught_up`` processes everything that is
available and stops, which is how batch schedules drive these jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.parse import parse_integer
from keyfold.functions.timeutil import utc_date
from keyfold.operators.tokenize import tokenize
from keyfold.operators.validate import parsed, rejected
from keyfold.plans.profile_jobs import PROFILE_ATTRS, one_profile_per_user
from keyfold.plans.sales_jobs import QUANTITY_AND_REVENUE
from keyfold.sources.versions import drop_version, version_path, versions
from keyfold.streaming.keyed_table import KeyedTable

LOG_COLUMNS = ("ip", "ts", "method", "path", "status", "server", "received_at")


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A single file becomes its folder plus a file-name filter; folders stay as they are."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) as a stream of its files, oldest first;
    the schema is taken from the data present."""
    schema = spark.read.parquet(path).schema
    folder, name = _split_file(spark, path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start with progress in ``checkpoint``: process what is available and stop
    (``available_now``), or keep running with a micro-batch every ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until the query has processed all available input, then surface any failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def _upserting(df: DataFrame, table: KeyedTable):
    """Writer that upserts each micro-batch of changed keys into ``table``."""
    return df.writeStream.outputMode("update").foreachBatch(_upsert_into(table))


def _appending(df: DataFrame, path: str):
    """Writer that appends rows to a Parquet folder through the exactly-once file sink."""
    return df.writeStream.outputMode("append").format("parquet").option("path", path)


def _upsert_into(table: KeyedTable):
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    return merge


# Word count: the full table of counts is written after each batch, as a new version.
def start_word_count(
    spark, source: str, target: str, checkpoint: str, max_files_per_trigger=None, available_now=True, interval=None,
) -> StreamingQuery:
    lines = read_stream(spark, source, max_files_per_trigger)
    counts = tokenize(lines, "line", "words").groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    table = KeyedTable(spark, target, ["word"])
    return _start(counts.writeStream.outputMode("complete").foreachBatch(table.replace), checkpoint, available_now, interval)


# Requests per ip: running counts in the state store, upserted by key.
def start_requests_per_ip(
    spark, source: str, target: str, checkpoint: str, max_files_per_trigger=None, available_now=True, interval=None,
) -> StreamingQuery:
    logs = read_stream(spark, source, max_files_per_trigger)
    counts = logs.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    table = KeyedTable(spark, target, ["ip"])
    return _start(_upserting(counts, table), checkpoint, available_now, interval)


# Requests per server and ten-minute window of request time, late rows allowed for six hours.
def windowed_counts(logs: DataFrame, lateness: str = "6 hours", width: str = "10 minutes") -> DataFrame:
    """Tumbling-window counts per server with a watermark on request time: state of a window is
    dropped once the watermark passes its end, and rows behind the watermark are not counted."""
    return (
        logs.withWatermark("ts", lateness)
        .groupBy("server", F.window("ts", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("server", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    )


def start_windowed_requests(
    spark, source: str, target: str, checkpoint: str, final_windows: str | None = None,
    lateness: str = "6 hours", width: str = "10 minutes",
    max_files_per_trigger=None, available_now=True, interval=None,
) -> tuple[StreamingQuery, ...]:
    """Two queries over the same stream: the keyed table ``target`` holds every window with its
    count so far (upserted as windows change), and ``final_windows`` receives each window once,
    appended when the watermark closes it."""
    table = KeyedTable(spark, target, ["server", "window_start"])
    live = windowed_counts(read_stream(spark, source, max_files_per_trigger), lateness, width)
    queries = [_start(_upserting(live, table), checkpoint + "/live", available_now, interval)]
    if final_windows:
        closed = windowed_counts(read_stream(spark, source, max_files_per_trigger), lateness, width)
        queries.append(_start(_appending(closed, final_windows), checkpoint + "/final", available_now, interval))
    return tuple(queries)


# Drop resent copies: rows equal in all columns are kept once.
def start_log_dedup(
    spark, source: str, target: str, checkpoint: str, max_files_per_trigger=None, available_now=True, interval=None,
) -> StreamingQuery:
    """Rows may arrive in any order and however late: no watermark drops them. So the state store
    holds every distinct row seen; for long runs, choose Spark's RocksDB state store, which keeps it on disk."""
    logs = read_stream(spark, source, max_files_per_trigger)
    kept = logs.dropDuplicates(list(LOG_COLUMNS))
    return _start(_appending(kept.select(*LOG_COLUMNS), target), checkpoint, available_now, interval)


# Attach each visitor's chosen profile name and city.
def start_visit_enrichment(
    spark, source: str, profiles: DataFrame, target: str, checkpoint: str, profile_copy: str,
    max_files_per_trigger=None, available_now=True, interval=None,
) -> StreamingQuery:
    """``profiles`` is reduced to one record per user and written once to ``profile_copy``, so
    each micro-batch joins against a compact Parquet table instead of recomputing the choice. The join keeps no
    state, so adaptive execution splits the visits of a user who has very many of a batch over several tasks."""
    one_profile_per_user(profiles).select("user_id", "name", "city").write.mode("overwrite").parquet(profile_copy)
    chosen = spark.read.parquet(profile_copy)
    visits = read_stream(spark, source, max_files_per_trigger)
    # Anonymous visits match nobody, whatever their part: it spreads them over all tasks.
    part = F.when(F.col("user_id").isNull(), F.xxhash64("ts", "page")).otherwise(0)
    enriched = visits.withColumn("_part", part).join(chosen.withColumn("_part", F.lit(0).cast("long")), ["user_id", "_part"], "left").select("user_id", "ts", "page", "action", "name", "city")
    return _start(_appending(enriched, target), checkpoint, available_now, interval)


# Sales totals: rejected rows to quarantine, valid rows summed per product and upserted.
def start_sales_totals(
    spark, source: str, target: str, checkpoint: str, quarantine: str,
    max_files_per_trigger=None, available_now=True, interval=None,
) -> tuple[StreamingQuery, StreamingQuery]:
    sales = read_stream(spark, source, max_files_per_trigger)
    bad = rejected(sales, QUANTITY_AND_REVENUE)
    q_bad = _start(_appending(bad, quarantine), checkpoint + "/quarantine", available_now, interval)
    valid = parsed(sales.select("product_id", "quantity", "revenue"), QUANTITY_AND_REVENUE)
    totals = valid.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity"), F.sum("revenue").alias("total_revenue")
    )
    table = KeyedTable(spark, target, ["product_id"])
    q_totals = _start(_upserting(totals, table), checkpoint + "/totals", available_now, interval)
    return q_totals, q_bad


# Per-user latest login date and activity count.
def start_user_activity(
    spark, source: str, target: str, checkpoint: str, max_files_per_trigger=None, available_now=True, interval=None,
) -> StreamingQuery:
    visits = read_stream(spark, source, max_files_per_trigger).where(F.col("user_id").isNotNull())
    is_login = F.col("action") == "login"
    per_user = visits.groupBy("user_id").agg(
        F.max(F.when(is_login, utc_date("ts"))).alias("login_date"),
        F.count(F.when(~is_login, 1)).alias("n_activities"),
    )
    table = KeyedTable(spark, target, ["user_id"])
    return _start(_upserting(per_user, table), checkpoint, available_now, interval)


# Visits that no purchase of the same user follows within a day.
VISIT_COLUMNS = "user_id string, ts timestamp, page string, action string"


def _without_purchase(visits: DataFrame, purchases: DataFrame, within: str) -> DataFrame:
    """The ``visits`` that none of the ``purchases`` of the same user follows by at most ``within``.

    Time is cut into spans as long as ``within``. What follows a visit is either later in its own span or early in the
    next one, so the last purchase of the one and the first of the other decide: a visit meets one row, however much
    its user buys."""
    span = lambda rows: rows.withColumn("_span", F.window("ts", within)["start"])
    bought = span(purchases.select("user_id", "ts"))
    own = bought.select("user_id", "_span", F.col("ts").alias("_last"), F.lit(None).cast("timestamp").alias("_first"))
    earlier = (F.col("_span") - F.expr(f"INTERVAL {within}")).alias("_span")
    following = bought.select("user_id", earlier, F.lit(None).cast("timestamp").alias("_last"), F.col("ts").alias("_first"))
    deciding = own.union(following).groupBy("user_id", "_span").agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"))
    follows = F.expr(f"coalesce(_last > ts, false) OR coalesce(_first <= ts + INTERVAL {within}, false)")
    return span(visits).join(deciding, ["user_id", "_span"], "left").where(~follows).select(*visits.columns)


def start_visits_without_purchase(
    spark, source: str, target: str, checkpoint: str, within: str = "24 hours", lateness: str = "6 hours",
    max_files_per_trigger=None, available_now=True, interval=None,
) -> StreamingQuery:
    """A visit is reported once, when its day is over: when a row of ``within`` and ``lateness`` later has come. Micro-batch
    ``b`` writes what it reports as version ``b + 1`` under ``target`` (see ``visits_without_purchase``), so one that
    runs again after a failure reports nothing twice.

    The rows of days that are not over yet are kept next to the progress in ``checkpoint``: those of about ``within`` and
    ``lateness`` together, and none from before."""
    kept = f"{checkpoint}/open"
    columns = ["user_id", "ts", "page", "action"]
    written: list[int] = []

    def close_days(batch: DataFrame, batch_id: int) -> None:
        earlier = [v for v in versions(spark, kept) if v <= batch_id][-1:]
        before = spark.read.schema(VISIT_COLUMNS).parquet(*[version_path(kept, v) for v in earlier]) if earlier else batch.limit(0)
        rows = batch.select(*columns, F.lit(True).alias("_new")).unionByName(before.select(*columns, F.lit(False).alias("_new")))
        # Every row tells the time, also one without a user.
        over = lambda ts: F.unix_micros(F.max(ts) - F.expr(f"INTERVAL {within}") - F.expr(f"INTERVAL {lateness}"))
        closed, closing = rows.agg(over(F.when(~F.col("_new"), F.col("ts"))), over(F.col("ts"))).first()
        if closed is not None:
            rows = rows.where(F.col("ts") > F.timestamp_micros(F.lit(closed)))
        is_over = F.col("ts") <= F.timestamp_micros(F.lit(closing).cast("long"))
        known = rows.where("user_id IS NOT NULL").select(*columns)
        visits = known.where(is_over & ~F.col("action").eqNullSafe("purchase"))
        alone = _without_purchase(visits, known.where("action = 'purchase'"), within)
        alone.write.mode("overwrite").parquet(version_path(target, batch_id + 1))
        rows.where(~is_over).select(*columns).write.mode("overwrite").parquet(version_path(kept, batch_id + 1))
        # Only the version this batch started from is needed again, should it be repeated.
        while written and written[0] < batch_id:
            drop_version(spark, kept, written.pop(0))
        written.append(batch_id + 1)

    visits = read_stream(spark, source, max_files_per_trigger)
    return _start(visits.writeStream.foreachBatch(close_days), checkpoint, available_now, interval)


def visits_without_purchase(spark: SparkSession, target: str) -> DataFrame:
    """All visits that ``start_visits_without_purchase`` has reported in ``target``."""
    return spark.read.schema(VISIT_COLUMNS).parquet(target).select("user_id", "ts", "page", "action")


# Spend per city, while purchases and changed profiles stream in.
SPEND_COLUMNS = "city string, n_purchases bigint, total_amount bigint"
_USER_SPEND = "user_id string, profile struct<name: string, age: string, gender: string, city: string>, n bigint, total bigint"


def _moves(users: DataFrame) -> DataFrame:
    """What changed ``users`` mean for the cities: their spend so far leaves the city it was counted in, and all of it
    goes to the city of the profile that is the greatest now."""
    counted = users.where("profile IS NOT NULL AND n > 0").selectExpr("profile.city", "n AS n_purchases", "total AS total_amount")
    before = users.where("was.profile IS NOT NULL AND was.n > 0")
    return counted.union(before.selectExpr("was.profile.city", "-was.n AS n_purchases", "-was.total AS total_amount"))


def start_spend_per_city(
    spark, purchases: str, profiles: str, target: str, checkpoint: str, max_files_per_trigger=None, available_now=True, interval=None,
) -> StreamingQuery:
    """The greatest profile and the spend of each user are kept in a keyed table next to the progress in ``checkpoint``.
    A batch only sends the changes of its own users to the keyed table ``target``; a city that has lost all purchases stays
    there with a count of 0 (see ``spend_per_city``)."""
    profile = F.struct(*PROFILE_ATTRS)  # the greatest one is found field by field, as bytes, NULL lowest
    bought = read_stream(spark, purchases, max_files_per_trigger).select("user_id", parse_integer("amount").alias("total"))
    bought = bought.where("total IS NOT NULL").selectExpr("user_id", "NULL AS profile", "1L AS n", "total")
    changed = read_stream(spark, profiles, max_files_per_trigger).select("user_id", profile.alias("profile"))
    facts = bought.union(changed.selectExpr("user_id", "profile", "0L AS n", "0L AS total")).where("user_id IS NOT NULL")
    users, cities = KeyedTable(spark, f"{checkpoint}/users", ["user_id"]), KeyedTable(spark, target, ["city"])

    def add_up(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("user_id").agg(F.max("profile").alias("profile"), F.sum("n").alias("n"), F.sum("total").alias("total"))
        before = users.read(_USER_SPEND, before_batch=batch_id).select("user_id", F.struct("profile", "n", "total").alias("was"))
        sum_with = lambda name: (F.col(name) + F.coalesce(F.col("was")[name], F.lit(0))).alias(name)
        merged = new.join(before, "user_id", "left").select(
            "user_id", F.greatest("profile", F.col("was")["profile"]).alias("profile"), sum_with("n"), sum_with("total"), "was"
        )
        moves = _moves(users.upsert(merged, batch_id)).withColumn("_new", F.lit(True))
        rows = moves.unionByName(cities.read(SPEND_COLUMNS, before_batch=batch_id).withColumn("_new", F.lit(False)))
        sums = rows.groupBy("city").agg(
            F.sum("n_purchases").alias("n_purchases"), F.sum("total_amount").alias("total_amount"), F.max("_new").alias("_new")
        )
        cities.upsert(sums.where("_new").drop("_new"), batch_id)

    return _start(facts.writeStream.foreachBatch(add_up), checkpoint, available_now, interval)


def spend_per_city(spark: SparkSession, target: str) -> DataFrame:
    """The cities with purchases in the keyed table of ``start_spend_per_city``."""
    return KeyedTable(spark, target, ["city"]).read(SPEND_COLUMNS).where("n_purchases > 0")
