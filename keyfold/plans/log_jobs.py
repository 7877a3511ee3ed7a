"""Web server log analytics over ``ip, ts, method, path, status, server, received_at``.

Every row counts, resent copies and late arrivals included, unless a job says otherwise. Days
and hours are UTC calendar units of the request time ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.timeutil import MICROS_PER_HOUR, utc_date, utc_hour_start, utc_micros
from keyfold.operators.aggregate import count_by
from keyfold.operators.ranking import top_k
from keyfold.operators.sequence import prior_running_max
from keyfold.operators.setops import union_all
from keyfold.operators.sketch import approx_distinct


def server_error(status: str = "status") -> Column:
    """Status is exactly three ASCII digits starting with 5; NULL counts as no error."""
    return F.coalesce(F.col(status).rlike(r"^5[0-9]{2}\z"), F.lit(False))


def requests_per_ip(*logs: DataFrame) -> DataFrame:
    """Rows per client IP exactly as written, over all given logs."""
    return count_by(union_all(*[lg.select("ip") for lg in logs]), "ip")


def requests_per_path(logs: DataFrame) -> DataFrame:
    """Log rows per requested path exactly as written."""
    return count_by(logs.select("path"), "path")


def status_counts_per_server(logs: DataFrame) -> DataFrame:
    """Log rows per server and status code."""
    return count_by(logs.select("server", "status"), ["server", "status"])


def error_rate_per_path(logs: DataFrame) -> DataFrame:
    """Requests, server errors (5xx) and their share per path."""
    out = logs.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count(F.when(server_error(), 1)).alias("n_errors")
    )
    return out.withColumn("error_rate", F.col("n_errors") / F.col("n_requests"))


def distinct_ips_per_day(logs: DataFrame) -> DataFrame:
    """Requests and distinct client IPs per UTC day."""
    return logs.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("ip").alias("n_ips")
    )


def approx_distinct_ips_per_day(logs: DataFrame) -> DataFrame:
    """Exact requests and an estimated number of distinct client IPs per UTC day."""
    return logs.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"), approx_distinct("ip").alias("n_ips")
    )


def top_ips(logs: DataFrame, k: int = 20) -> DataFrame:
    """The twenty client IPs with the most log rows."""
    counts = requests_per_ip(logs)
    return top_k(counts, k, [F.col("n").desc(), F.col("ip").asc()]).select("rank", "ip", "n")


def heavy_hitter_ips(logs: DataFrame, share: float = 0.01) -> DataFrame:
    """IPs sending at least ``share`` of all rows, with their (exact) counts.

    The total is a scalar subquery evaluated once; per-IP counts are combined map-side, so the
    hot crawler IP costs one partial row per task.
    """
    total = logs.select(F.count(F.lit(1))).scalar()
    return requests_per_ip(logs).where(F.col("n") >= F.lit(share) * total)


def hourly_requests(logs: DataFrame) -> DataFrame:
    """Requests, server errors and distinct IPs per server and UTC hour."""
    return logs.groupBy("server", utc_hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(server_error(), 1)).alias("n_errors"),
        F.count_distinct("ip").alias("n_ips"),
    )


def peak_requests_per_ip(logs: DataFrame, micros: int = 60_000_000) -> DataFrame:
    """The most requests of each IP within any stretch of ``micros``, and when the first such stretch
    starts. Resent copies count once.

    A stretch starts at a request and ends in the same or the next bucket of its length, so each row
    goes to two buckets and a busy IP is spread over all its buckets."""
    at = utc_micros("ts")
    own = F.floor(at / micros)
    rows = logs.withColumn("_b", F.explode(F.array(own, own - 1))).repartition("ip", "_b").distinct()
    w = Window.partitionBy("ip", "_b").orderBy("_at").rangeBetween(Window.currentRow, micros - 1)
    counted = rows.select("ip", "_b", at.alias("_at")).withColumn("n", F.count(F.lit(1)).over(w))
    starts = counted.where(F.floor(F.col("_at") / micros) == F.col("_b"))
    peak = starts.groupBy("ip").agg(F.max(F.struct("n", (-F.col("_at")).alias("back"))).alias("_peak"))
    return peak.select("ip", F.col("_peak.n").alias("peak_requests"), F.timestamp_micros(-F.col("_peak.back")).alias("peak_start"))


def late_log_rows(logs: DataFrame, allowance_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per server and UTC day of ``ts``: rows, rows behind the watermark, and the largest delay.

    A row's watermark is the largest ``ts`` among its server's rows with a strictly earlier
    ``received_at``, minus the allowance. The running maximum is computed per minute of
    arrival and stitched across buckets, so each server's rows never meet in one task.
    """
    rows = logs.select("server", "ts", "received_at")
    rows = prior_running_max(rows, "server", "received_at", "ts", "_seen", bucket_micros=60_000_000)
    late = F.col("_seen").isNotNull() & (utc_micros("ts") < utc_micros("_seen") - F.lit(allowance_micros))
    delay = F.floor((utc_micros("received_at") - utc_micros("ts")) / 1_000_000)
    rows = rows.select("server", utc_date("ts").alias("day"), late.alias("_late"), delay.alias("_delay"))
    return rows.groupBy("server", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_late"), 1)).alias("n_late"),
        F.max(F.when(F.col("_late"), F.col("_delay"))).cast("bigint").alias("max_delay_seconds"),
    )


_ERR = "coalesce(regexp_full_match(status, '5[0-9][0-9]'), false)"
_DAY = "CAST(ts AT TIME ZONE 'UTC' AS DATE)"

REQUESTS_PER_IP_SQL = "SELECT ip, count(*) AS n FROM access_logs GROUP BY ip"
REQUESTS_PER_PATH_SQL = "SELECT path, count(*) AS n FROM access_logs GROUP BY path"
STATUS_COUNTS_PER_SERVER_SQL = "SELECT server, status, count(*) AS n FROM access_logs GROUP BY server, status"
ERROR_RATE_PER_PATH_SQL = f"""
SELECT path, count(*) AS n_requests, count(*) FILTER (WHERE {_ERR}) AS n_errors,
       (count(*) FILTER (WHERE {_ERR}))::DOUBLE / count(*) AS error_rate
FROM access_logs GROUP BY path
"""
DISTINCT_IPS_PER_DAY_SQL = f"""
SELECT {_DAY} AS day, count(*) AS n_requests, count(DISTINCT ip) AS n_ips FROM access_logs GROUP BY 1
"""
# The job's counts are exact, so the exact heavy hitters state its result.
HEAVY_HITTER_IPS_SQL = """
SELECT ip, count(*) AS n FROM access_logs GROUP BY ip
HAVING count(*) >= 0.01 * (SELECT count(*) FROM access_logs)
"""
TOP_IPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, ip) AS INTEGER) AS rank, ip, n
FROM (SELECT ip, count(*) AS n FROM access_logs GROUP BY ip) QUALIFY rank <= 20
"""
HOURLY_REQUESTS_SQL = f"""
SELECT server, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS n_requests,
       count(*) FILTER (WHERE {_ERR}) AS n_errors, count(DISTINCT ip) AS n_ips
FROM access_logs GROUP BY 1, 2
"""
LATE_LOG_ROWS_SQL = f"""
WITH r AS (
  SELECT server, ts, received_at,
         max(ts) OVER (PARTITION BY server ORDER BY received_at
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
  FROM access_logs
), t AS (
  SELECT server, {_DAY} AS day, seen IS NOT NULL AND ts < seen - INTERVAL 1 HOUR AS late,
         CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay
  FROM r
)
SELECT server, day, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       max(delay) FILTER (WHERE late) AS max_delay_seconds
FROM t GROUP BY server, day
"""

DISTINCT_LOG_ROWS_SQL = "SELECT DISTINCT ip, ts, method, path, status, server, received_at FROM access_logs"

PEAK_REQUESTS_PER_IP_SQL = """
WITH c AS (SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n
           FROM (SELECT DISTINCT * FROM access_logs)),
m AS (SELECT *, max(n) OVER (PARTITION BY ip) AS most FROM c)
SELECT ip, most AS peak_requests, min(ts) AS peak_start FROM m WHERE n = most GROUP BY ip, most
"""
