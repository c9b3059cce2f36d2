"""Per-client behaviour features and the models built on them.

Client features are plain aggregates over a client's records, computed in
one ``groupBy`` (map-side partial aggregation, so the busiest client is summed
in parallel).  The bot model is a Bernoulli Naive Bayes over single lines,
trained and applied from per-client line and feature counts; clusters are
MLlib k-means over the per-client feature table.  Both work on one small row
per client.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.weblog import request_method, request_path

FEATURES = [
    "log_requests", "path_diversity", "head_share", "non_get_share", "client_error_share",
    "server_error_share", "static_share", "root_share", "http10_share", "log_median_bytes",
    "night_share", "active_hours", "log_requests_per_hour", "redirect_share",
    "not_found_share", "login_share", "api_share", "user_share", "article_share", "query_share",
    "automated_agent", "mobile_agent_share",
]

# User-agent fragments of scripted clients and crawlers (case-insensitive).
AUTOMATED_AGENT = r"(?i)(bot|crawl|spider|curl|wget|python|scrapy|http-client|java/)"


def _share(condition) -> F.Column:
    return F.avg(F.when(condition, 1.0).otherwise(0.0))


def agent_features(combined: DataFrame) -> DataFrame:
    """Per client, from its lines that carry a user agent (combined format)."""
    agent = F.coalesce(F.col("agent"), F.lit(""))
    return (combined.where(F.col("agent").isNotNull()).groupBy("ip").agg(
        F.max(F.when(agent.rlike(AUTOMATED_AGENT), 1.0).otherwise(0.0)).alias("automated_agent"),
        _share(agent.contains("Mobile")).alias("mobile_agent_share")))


def client_features(records: DataFrame, combined: DataFrame | None = None) -> DataFrame:
    """One row per client of ``records`` with the behaviour features in ``FEATURES``.

    ``records`` are strict-grammar records; ``combined`` (lenient-parsed lines
    with an ``agent`` column) adds the user-agent features, which are 0 for
    clients that never sent one.
    """
    method = request_method("request")
    path = request_path("request")
    hour = F.floor(F.pmod(F.unix_seconds("ts"), F.lit(86400)) / 3600)
    per = records.groupBy("ip").agg(
        F.count("*").alias("_n"),
        F.approx_count_distinct(path).alias("_paths"),
        _share(method == "HEAD").alias("head_share"),
        _share(method != "GET").alias("non_get_share"),
        _share(F.col("status").between(400, 499)).alias("client_error_share"),
        _share(F.col("status").between(500, 599)).alias("server_error_share"),
        _share(F.col("status").between(300, 399)).alias("redirect_share"),
        _share(path.startswith("/static/")).alias("static_share"),
        _share(path == "/").alias("root_share"),
        _share(F.col("request").endswith("HTTP/1.0")).alias("http10_share"),
        F.percentile_approx("bytes", 0.5, 1000).alias("_median_bytes"),
        _share(hour < 6).alias("night_share"),
        F.count_distinct(F.floor(F.unix_seconds("ts") / 3600)).alias("_hours"),
        _share(F.col("status") == 404).alias("not_found_share"),
        _share(path.isin("/login", "/logout")).alias("login_share"),
        _share(path.startswith("/api/")).alias("api_share"),
        _share(path.startswith("/user/")).alias("user_share"),
        _share(path.startswith("/articles/")).alias("article_share"),
        _share(path.contains("?")).alias("query_share"))
    per = per.select(
        "ip", "_n",
        F.log1p("_n").alias("log_requests"),
        (F.col("_paths") / F.col("_n")).alias("path_diversity"),
        "head_share", "non_get_share", "client_error_share", "server_error_share", "static_share",
        "root_share", "http10_share",
        F.log1p(F.coalesce("_median_bytes", F.lit(0))).alias("log_median_bytes"),
        "night_share",
        F.col("_hours").cast("double").alias("active_hours"),
        F.log1p(F.col("_n") / F.greatest(F.col("_hours"), F.lit(1))).alias("log_requests_per_hour"),
        "redirect_share", "not_found_share", "login_share", "api_share", "user_share",
        "article_share", "query_share")
    if combined is None:
        with_agents = per.select("*", F.lit(0.0).alias("automated_agent"), F.lit(0.0).alias("mobile_agent_share"))
    else:
        with_agents = per.join(agent_features(combined), "ip", "left")
    return with_agents.fillna(0.0, subset=FEATURES)


LINE_FEATURES = [
    "get", "head", "post", "other_method", "status_2xx", "status_3xx", "status_404", "status_4xx_other",
    "status_5xx", "night", "root", "static", "api", "user", "article", "feed", "login", "query",
    "http10", "http2", "small_body", "large_body", "no_body", "automated_agent", "mobile_agent",
    "browser_agent",
]


def line_features(lines: DataFrame) -> DataFrame:
    """``ip`` and one 0/1 column per entry of ``LINE_FEATURES`` for each log line.

    ``lines`` are lenient-parsed records (strict lines included), so the user
    agent is used where the line carries one.
    """
    method = request_method("request")
    path = request_path("request")
    status = F.col("status")
    hour = F.floor(F.pmod(F.unix_seconds("ts"), F.lit(86400)) / 3600)
    agent = F.coalesce(F.col("agent"), F.lit(""))
    flags = [
        method == "GET", method == "HEAD", method == "POST", ~method.isin("GET", "HEAD", "POST"),
        status.between(200, 299), status.between(300, 399), status == 404,
        status.between(400, 499) & (status != 404), status.between(500, 599), hour < 6,
        path == "/", path.startswith("/static/"), path.startswith("/api/"), path.startswith("/user/"),
        path.startswith("/articles/"), path.startswith("/feeds/"), path.isin("/login", "/logout"),
        path.contains("?"), F.col("request").endswith("HTTP/1.0"), F.col("request").endswith("HTTP/2.0"),
        F.col("bytes") < 500, F.col("bytes") > 10_000, F.col("bytes").isNull(),
        agent.rlike(AUTOMATED_AGENT), agent.contains("Mobile"), agent.contains("Mozilla"),
    ]
    return lines.select("ip", *[F.coalesce(c, F.lit(False)).cast("double").alias(n)
                                for n, c in zip(LINE_FEATURES, flags)])


def client_line_counts(line_flags: DataFrame) -> DataFrame:
    """Per client: ``_n`` lines and, per entry of ``LINE_FEATURES``, the lines showing it.

    This is all a Bernoulli Naive Bayes model needs from a client, so the
    model trains and scores on one small row per client, built by a
    map-side partial aggregate over the lines.
    """
    return line_flags.groupBy("ip").agg(
        F.count("*").alias("_n"), *[F.sum(f).alias(f) for f in LINE_FEATURES])


def train_bot_model(train_clients: DataFrame, label: str = "label", smoothing: float = 1.0) -> DataFrame:
    """Bernoulli Naive Bayes over single lines, each labelled with its client's label.

    ``train_clients`` holds ``client_line_counts`` rows with a ``label``.  For
    each class the chance of each feature on a line is its smoothed share of
    the class's lines.  The classes get equal priors (bots are a minority
    and must not be outvoted).  The model is a table with one row per
    feature: ``feature``, ``present`` and ``absent``, the log-likelihood
    ratios (bot against human) of a line showing or not showing it.
    """
    def per_class(c, value):
        return F.sum(F.when(F.col(label) == value, F.col(c)).otherwise(0))

    sums = train_clients.agg(
        per_class("_n", 1.0).alias("_n_bot"), per_class("_n", 0.0).alias("_n_human"),
        *[per_class(f, 1.0).alias(f"{f}_bot") for f in LINE_FEATURES],
        *[per_class(f, 0.0).alias(f"{f}_human") for f in LINE_FEATURES])

    def share(f, side):
        return (F.col(f"{f}_{side}") + smoothing) / (F.col(f"_n_{side}") + 2 * smoothing)

    rows = [F.struct(F.lit(f).alias("feature"),
                     F.log(share(f, "bot") / share(f, "human")).alias("present"),
                     F.log((1 - share(f, "bot")) / (1 - share(f, "human"))).alias("absent"))
            for f in LINE_FEATURES]
    return sums.select(F.explode(F.array(*rows)).alias("m")).select("m.*")


def score_clients(model: DataFrame, clients: DataFrame) -> DataFrame:
    """``ip, _n, score``: probability that a client is automated given all its lines.

    Lines are independent given the class, so with equal priors a client's
    log-odds is the sum over its lines of each line's log-likelihood ratio:
    for every feature, the lines showing it times ``present`` plus the
    others times ``absent``.  The model has one row per feature; its few
    numbers become literals of the scoring expression.
    """
    weights = {r.feature: (r.present, r.absent) for r in model.collect()}
    logit = sum((F.col(f) * weights[f][0] + (F.col("_n") - F.col(f)) * weights[f][1] for f in LINE_FEATURES),
                F.lit(0.0))
    clipped = F.greatest(F.least(logit, F.lit(700.0)), F.lit(-700.0))
    return clients.select("ip", "_n", (1.0 / (1.0 + F.exp(-clipped))).alias("score"))


def balanced_accuracy(scored: DataFrame, label: str = "label") -> float | None:
    """Mean of the recall on each class, with ``score >= 0.5`` meaning positive."""
    pred = F.col("score") >= 0.5
    row = scored.agg(
        F.try_divide(F.count_if(pred & (F.col(label) == 1.0)), F.count_if(F.col(label) == 1.0)).alias("tpr"),
        F.try_divide(F.count_if(~pred & (F.col(label) == 0.0)), F.count_if(F.col(label) == 0.0)).alias("tnr")).first()
    if row.tpr is None or row.tnr is None:
        return None
    return (row.tpr + row.tnr) / 2


CLUSTER_FEATURES = [
    "log_requests", "path_diversity", "head_share", "non_get_share", "client_error_share",
    "server_error_share", "static_share", "night_share", "log_requests_per_hour", "log_median_bytes",
]


def behaviour_clusters(features: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """``ip, cluster`` plus the features: k-means on standardised behaviour features."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    columns = ["ip", F.col("cluster").cast("int").alias("cluster"), *CLUSTER_FEATURES]
    if features.limit(1).count() == 0:
        return features.withColumn("cluster", F.lit(None).cast("int")).select(*columns)
    model = pipeline.fit(features)
    return model.transform(features).select(*columns)
