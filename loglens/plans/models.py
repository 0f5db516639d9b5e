"""Models learned from the request history.

* ``hourly_volume_forecast`` - next day's hourly requests per host, as the
  mean of the same hour of day over the last ``days`` days of the dense
  hourly grid (quiet hours count as zero). Seasonal averages are robust for
  daily-periodic web traffic and need no per-host fitting.
* ``automated_client_classifier`` - a logistic regression (Spark MLlib)
  over behavioural features of each client (address and agent), trained
  with the listed scanner and monitor traffic as positive examples, that
  scores every client - including unlisted ones that behave like a bot.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.time import date_of, epoch_seconds, hour_of, hour_start
from loglens.operators import noise
from loglens.operators.grid import densify
from loglens.operators.lineage import cut_lineage
from loglens.plans.analytics import hourly_counts
from loglens.sources.ranges import parse_hour_key
from loglens.sources.tables import LogTables


def hourly_volume_forecast(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Forecast of each host's requests for every hour of the day after the
    last day whose files are complete: the mean count of that hour of day over the last
    ``days`` days (fewer if the history is shorter), with the number of
    days averaged and the last observed value of that hour."""
    newest = LogTables(spark, root).access_requests.agg(F.max("file_hour")).first()[0]
    last = None
    if newest is not None:
        last = (parse_hour_key(newest) + timedelta(hours=1)).date() - timedelta(days=1)
    if last is None:
        return spark.createDataFrame(
            [], "host string, hour_start timestamp_ntz, forecast double, history_days bigint, "
                "last_count bigint")
    # Only the days that are averaged get a grid, whatever times were logged.
    span = datetime.combine(last - timedelta(days=days - 1), time()), datetime.combine(last, time(23))
    recent = densify(hourly_counts(spark, root), ["host"], "hour_start", ["count"], "1 HOUR", span)
    recent = recent.withColumn("date", date_of("hour_start")).withColumn("hour", hour_of("hour_start"))
    stats = recent.groupBy("host", "hour").agg(
        F.avg("count").alias("forecast"),
        F.count(F.lit(1)).alias("history_days"),
        F.max_by("count", "date").alias("last_count"),
    )
    next_day = F.lit(last).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    return stats.select(
        "host", F.timestamp_add("HOUR", F.col("hour"), next_day).alias("hour_start"),
        "forecast", "history_days", "last_count",
    )


FEATURES = [
    "log_requests", "path_diversity", "client_error_share", "not_found_share", "server_error_share",
    "non_get_share", "night_share", "signed_in_share", "params_share", "host_diversity",
    "active_hour_share", "log_mean_bytes",
]


def client_features(requests: DataFrame) -> DataFrame:
    """Behavioural features per client (remote_ip, user_agent) from typed
    requests with a time; all are aggregates, partial-aggregated per
    client."""
    r = requests.where(F.col("remote_ip").isNotNull() & F.col("user_agent").isNotNull())
    status = F.col("status")
    agg = r.groupBy("remote_ip", "user_agent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("path").alias("_paths"),
        F.approx_count_distinct("host").alias("_hosts"),
        F.count(F.when((status >= 400) & (status < 500), 1)).alias("_4xx"),
        F.count(F.when(status == 404, 1)).alias("_404"),
        F.count(F.when(status >= 500, 1)).alias("_5xx"),
        F.count(F.when(F.col("method") != "GET", 1)).alias("_non_get"),
        F.count(F.when(hour_of("timestamp") < 6, 1)).alias("_night"),
        F.count(F.when(F.col("email").isNotNull(), 1)).alias("_signed_in"),
        F.count(F.when(F.col("params").isNotNull(), 1)).alias("_params"),
        F.approx_count_distinct(hour_start("timestamp")).alias("_hours"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.avg("bytes_sent").alias("_bytes"),
    )
    n = F.col("requests")
    span = (epoch_seconds("_last") - epoch_seconds("_first")) / 3600.0
    span_hours = F.greatest(F.lit(1.0), F.floor(span) + 1.0)
    return agg.select(
        "remote_ip", "user_agent", "requests",
        F.log1p(n).alias("log_requests"),
        (F.col("_paths") / n).alias("path_diversity"),
        (F.col("_4xx") / n).alias("client_error_share"),
        (F.col("_404") / n).alias("not_found_share"),
        (F.col("_5xx") / n).alias("server_error_share"),
        (F.col("_non_get") / n).alias("non_get_share"),
        (F.col("_night") / n).alias("night_share"),
        (F.col("_signed_in") / n).alias("signed_in_share"),
        (F.col("_params") / n).alias("params_share"),
        (F.col("_hosts") / n).alias("host_diversity"),
        F.least(F.lit(1.0), F.col("_hours") / span_hours).alias("active_hour_share"),
        F.log1p(F.coalesce(F.col("_bytes"), F.lit(0.0))).alias("log_mean_bytes"),
    )


def labelled_clients(t: LogTables) -> DataFrame:
    """Client features with ``label`` 1.0 for listed scanner or monitor
    traffic and 0.0 otherwise."""
    typed = noise.typed(t.access_requests).where(F.col("timestamp").isNotNull())
    feats = client_features(typed)
    flagged = noise.flag_noise(feats, t.scanner_addresses, t.monitor_agents)
    return flagged.withColumn(
        "label", (F.col("is_scanner") | F.col("is_monitor")).cast("double")
    ).drop("is_scanner", "is_monitor")


def train_classifier(clients: DataFrame, seed: int = 7):
    """Fit the scaling + logistic regression pipeline on labelled clients.
    Positives are rare, so they are up-weighted to balance the classes."""
    counts = clients.groupBy("label").count().collect()
    by_label = {r["label"]: r["count"] for r in counts}
    pos, neg = by_label.get(1.0, 0), by_label.get(0.0, 0)
    w_pos = (neg / pos) if pos else 1.0
    weighted = clients.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(w_pos)).otherwise(1.0))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.01, maxIter=100),
    ])
    return pipeline.fit(weighted)


def score_clients(model, clients: DataFrame) -> DataFrame:
    scored = model.transform(clients)
    p = vector_to_array("probability")[1]
    return scored.select(
        "remote_ip", "user_agent", "requests", F.col("label").cast("int").alias("listed"),
        p.alias("automated_probability"), (p >= 0.5).alias("automated"),
    )


def automated_addresses(spark: SparkSession, root: str) -> DataFrame:
    """``remote_ip`` of the addresses that send at least half of their
    requests through clients that the classifier flags. Without listed
    traffic to learn from, none is flagged."""
    scored = automated_client_classifier(spark, root)
    sent = F.sum(F.when(F.col("automated"), F.col("requests")).otherwise(0))
    return scored.groupBy("remote_ip").agg(sent.alias("_sent"), F.sum("requests").alias("_all")).where(
        2 * F.col("_sent") >= F.col("_all")).select("remote_ip")


def automated_client_classifier(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Score every client (address and agent) for automated behaviour with a
    model trained on the listed scanner and monitor traffic."""
    t = LogTables(spark, root)
    # Training makes several passes over the client table; it is small
    # (one row per client) and materialised once in the checkpoint folder.
    clients = cut_lineage(labelled_clients(t))
    model = train_classifier(clients, seed)
    return score_clients(model, clients)
