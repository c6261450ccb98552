"""Data-quality reports over the rating history and the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.functions.vectors import dot
from factorlab.operators import recommend as R
from factorlab.operators import requests as Q
from factorlab.operators.als import train_als
from factorlab.operators.positions import with_position
from factorlab.operators.separation import silhouettes
from factorlab.operators.splits import holdout
from factorlab.operators.stability import compare_fits
from factorlab.plans import sql as _q
from factorlab.plans.common import models, table, usable_ratings, write_and_read
from factorlab.plans.service import PARSED_REQUESTS, VALIDATED_REQUESTS, gate_table
from factorlab.session import run_dir

# A rating counts as late when it reached the table more than this long after it was given.
LATE_AFTER_SECONDS = 2 * 24 * 3600


def rating_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load month and title: usable ratings, their mean and spread, late and undated rows.

    Shows when late or replayed loads shift what a model trains on. Partial
    aggregation keeps a very popular title cheap.
    """
    r = usable_ratings(spark, data_dir)
    late = (F.unix_micros("loaded_at") - F.unix_micros("rated_at")) > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    # The UTC calendar date, whatever the session time zone.
    utc_date = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    return r.groupBy(F.trunc(utc_date, "month").alias("load_month"), "item_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias("stddev_rating"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("rated_at").isNull(), 1)).alias("undated_rows"),
    )


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per factorization model at its latest version: how many members, titles and rating
    rows it can score, against how many there are."""
    m = models(spark, data_dir)
    users = m.factors("user").select("model_name", "version", F.col("id").alias("user_id"))
    items = m.factors("item").select("model_name", "version", F.col("id").alias("item_id"))
    versions = users.select("model_name", "version").union(items.select("model_name", "version")).distinct()

    def covered(ids: DataFrame, key: str, keys: DataFrame, name: str) -> DataFrame:
        have = ids.join(keys, key).groupBy("model_name", "version").agg(F.count(F.lit(1)).alias(f"{name}_scored"))
        return versions.join(have, ["model_name", "version"], "left").select(
            "model_name", "version", F.lit(ids.count()).alias(name),
            F.coalesce(F.col(f"{name}_scored"), F.lit(0)).alias(f"{name}_scored"),
        )

    members = table(spark, data_dir, "members").select("user_id").distinct()
    titles = table(spark, data_dir, "titles").select("item_id").distinct()
    out = covered(members, "user_id", users, "members").join(
        covered(titles, "item_id", items, "titles"), ["model_name", "version"]
    )
    rows = table(spark, data_dir, "ratings").select("user_id", "item_id")

    def knowing(keys: DataFrame, key: str, name: str) -> DataFrame:
        """The models that know each id, in one sorted list."""
        return keys.groupBy(key).agg(F.array_sort(F.collect_set(F.struct("model_name", "version"))).alias(name))

    # A rating meets one list per side; equal pairs of lists are counted before any model is unfolded.
    scored = (
        rows.join(knowing(users, "user_id", "by_user"), "user_id")
        .join(knowing(items, "item_id", "by_item"), "item_id")
        .groupBy("by_user", "by_item")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.explode(F.array_intersect("by_user", "by_item")).alias("model"), "n")
        .groupBy("model.model_name", "model.version")
        .agg(F.sum("n").alias("rating_rows_scored"))
    )
    return (
        out.join(scored, ["model_name", "version"], "left")
        .select(
            "model_name", "version", "members", "members_scored", "titles", "titles_scored",
            F.lit(rows.count()).alias("rating_rows"),
            F.coalesce(F.col("rating_rows_scored"), F.lit(0)).alias("rating_rows_scored"),
        )
    )


def model_version_drift(spark: SparkSession, data_dir: str, model: str = "demo", n: int = 10) -> DataFrame:
    """How much each user's top-``n`` items changed between a model's previous and latest version.

    Users known to both versions get one row: ``model_name, user_id,
    from_version, to_version, kept`` (items of the latest list that were in
    the previous one) and ``same_first`` (the first recommendation is
    unchanged). Helps decide whether a retrained version is worth serving.
    """
    m = models(spark, data_dir)
    versions = m.complete_versions(model)
    if len(versions) < 2:
        return spark.createDataFrame(
            [], "model_name string, user_id bigint, from_version int, to_version int, kept bigint, same_first boolean"
        )
    old, new = versions[-2], versions[-1]

    def top(version: int) -> DataFrame:
        users, items = m.version_factors("user", model, version), m.version_factors("item", model, version)
        return R.top_items(users, items, n).withColumn("v", F.lit(version))

    both = top(old).unionByName(top(new))
    per_item = both.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("lists"),
        F.min(F.when(F.col("v") == new, F.col("rank"))).alias("new_rank"),
        F.min(F.when(F.col("v") == old, F.col("rank"))).alias("old_rank"),
    )
    per_user = per_item.groupBy("user_id").agg(
        F.count(F.when(F.col("lists") == 2, 1)).alias("kept"),
        F.max(F.when((F.col("new_rank") == 1) & (F.col("old_rank") == 1), 1).otherwise(0)).alias("_same"),
        F.max(F.when(F.col("new_rank").isNotNull(), 1).otherwise(0)).alias("_in_new"),
        F.max(F.when(F.col("old_rank").isNotNull(), 1).otherwise(0)).alias("_in_old"),
    )
    return per_user.where((F.col("_in_new") == 1) & (F.col("_in_old") == 1)).select(
        F.lit(model).alias("model_name"), "user_id",
        F.lit(old).cast("int").alias("from_version"), F.lit(new).cast("int").alias("to_version"),
        "kept", (F.col("_same") == 1).alias("same_first"),
    )


# The vectors that each segment model divides.
SEGMENT_SIDES = {"seg_users": "user", "seg_items": "item"}


def segment_stability(spark: SparkSession, data_dir: str, factors: str = "seg") -> DataFrame:
    """How many members change segment from each saved fit to the next, however segments are numbered.

    Every version in the log of refits divides the factors of the latest ``factors`` model. Where many move, segment reports of
    the two versions can't be compared.
    """
    refits = table(spark, data_dir, "segment_refits")
    out = None
    for name, side in SEGMENT_SIDES.items():
        # One row per fit and center.
        fits: dict[int, list] = {}
        for r in refits.where(F.col("model_name") == name).select("version", "cluster", "center").collect():
            fits.setdefault(r["version"], []).append((r["cluster"], list(r["center"])))
        vectors = models(spark, data_dir).factors(side, factors)
        found = compare_fits(vectors, sorted(fits.items())).select(F.lit(name).alias("model_name"), "*")
        out = found if out is None else out.unionByName(found)
    return out


def holdout_ranking_quality(spark: SparkSession, data_dir: str, n: int = 10, liked: float = 4.0) -> DataFrame:
    """How many held-out titles that users liked are in their ``n`` best items, and in the ``n`` most rated ones.

    Each user's first ten ratings are held out and a factorization is fitted to the others. Both lists leave out what
    a user has already rated. A model that finds no more than ``popular`` does is not worth serving.
    """
    rows = holdout(usable_ratings(spark, data_dir)).select("user_id", "item_id", "rating", "is_test")
    rows = write_and_read(rows, run_dir(spark, "ranking_holdout"))
    train = rows.where("not is_test")
    users, items = train_als(train)
    owned = write_and_read(train.select("user_id", "item_id").distinct(), run_dir(spark, "ranking_owned"))
    order = [F.col("count").desc(), F.col("item_id").asc()]
    places = write_and_read(with_position(train.groupBy("item_id").count(), order, "place").select("item_id", "place"), run_dir(spark, "ranking_places"))
    tested = rows.where(F.col("is_test") & (F.col("rating") >= liked)).select("user_id", "item_id").distinct()
    relevant = tested.join(owned, ["user_id", "item_id"], "left_anti").join(places, "item_id", "left_semi").join(owned, "user_id", "left_semi")
    relevant = write_and_read(relevant, run_dir(spark, "ranking_relevant"))
    judged = relevant.select("user_id").distinct()

    listed = R.top_items(users.join(judged.withColumnRenamed("user_id", "id"), "id", "left_semi"), items, n, hidden=owned.join(judged, "user_id", "left_semi"))
    by_model = relevant.join(listed.select("user_id", "item_id", F.lit(1).alias("model")), ["user_id", "item_id"], "left")
    # An item's place in a user's list is its place among all items less those before it that the user has.
    own = owned.join(judged, "user_id", "left_semi").withColumn("own", F.lit(1)).unionByName(relevant.withColumn("own", F.lit(0)))
    before = F.sum("own").over(Window.partitionBy("user_id").orderBy("place"))
    by_count = own.join(places, "item_id").withColumn("before", before).where("own = 0").select("user_id", "item_id", (F.col("place") - F.col("before") <= n).cast("int").alias("popular"))
    names = ("model", "popular")
    per_user = by_model.join(by_count, ["user_id", "item_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("relevant"), *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in names])
    totals = per_user.agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("relevant"), F.lit(0)).alias("relevant"),
        F.array(*[F.struct(F.lit(x).alias("recommender"), F.coalesce(F.sum(x), F.lit(0)).alias("hits"), F.count_if(F.col(x) > 0).alias("served")) for x in names]).alias("lists"),
    )
    return totals.select("users", "relevant", F.inline("lists")).select(
        "recommender", "users", "relevant", "hits", F.try_divide("hits", "relevant").alias("recall"), F.try_divide("served", "users").alias("hit_rate")
    )


def forecast_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and month, how far forecasts were from the ratings that users gave afterwards.

    Each forecast request is scored by the version that was in service when it came, so a later version changes no
    earlier forecast. The outcome is the user's next rating of that title, if there is one.
    """
    m = models(spark, data_dir)
    sides = [t.groupBy("model_name", "version").agg(F.max("saved_at").alias(f"{name}_at")) for name, t in (("user", m.user_factors), ("item", m.item_factors))]
    saved = sides[0].join(sides[1], ["model_name", "version"]).groupBy("model_name").agg(F.collect_list(F.struct("version", F.greatest("user_at", "item_at").alias("at"))).alias("versions"))
    asked = gate_table(spark, data_dir).where((F.col("route") == Q.FORECAST) & F.col("status").isin("ok", "unknown_id"))
    asked = asked.select("request_id", "received_at", F.col("name").alias("model_name"), "user_id", "item_id").join(saved, "model_name")
    in_service = F.array_max(F.filter("versions", lambda v: v["at"] <= F.col("received_at")))["version"]
    asked = asked.withColumn("version", in_service).drop("versions")
    u, i = (t.select("model_name", "version", f"{name}_id", F.col("features").cast("array<double>").alias(name)) for name, t in (("user", m.user_factors), ("item", m.item_factors)))
    scored = asked.join(u, ["model_name", "version", "user_id"]).join(i, ["model_name", "version", "item_id"])
    scored = write_and_read(scored.select("request_id", "received_at", "model_name", "version", "user_id", "item_id", dot(F.col("user"), F.col("item")).alias("score")), run_dir(spark, "past_forecasts"))
    # Repeats of a rating are merged before they meet the requests for their pair.
    pair = ["user_id", "item_id"]
    given = usable_ratings(spark, data_dir).where("rated_at is not null").join(scored.select(*pair).distinct(), pair, "left_semi").groupBy(*pair, "rated_at").agg(F.min("rating").alias("rating"))
    later = scored.select("request_id", "received_at", *pair).join(given, pair).where("rated_at > received_at")
    outcomes = later.groupBy("request_id").agg(F.min_by("rating", "rated_at").alias("outcome"))
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")), "month")
    error = F.col("score") - F.col("outcome")
    return scored.join(outcomes, "request_id", "left").groupBy("model_name", "version", month.alias("month")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("outcome").alias("judged"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("mean_error")
    )


def segment_separation(spark: SparkSession, data_dir: str, model: str = "seg") -> DataFrame:
    """How clearly the saved user and item segments stand apart: mean silhouette of each and members that fit another better."""
    m = models(spark, data_dir)
    found = []
    for name, side in (("seg_users", "user"), ("seg_items", "item")):
        _, centers = m.load_centers(name)
        own = silhouettes(m.factors(side, model).select("features"), centers)
        found.append(own.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"), F.avg("silhouette").alias("silhouette"), F.count_if(F.col("silhouette") < 0).alias("misplaced")).select(F.lit(name).alias("model_name"), "*"))
    return found[0].unionByName(found[1])


# ---------------------------------------------------------------------------
# Each result stated in plain SQL (DuckDB, input tables as views); the tests compare the jobs with it
# ---------------------------------------------------------------------------

RATING_DRIFT_REPORT_SQL = _q.with_ctes(_q.CLEAN_RATINGS, body=f"""
SELECT CAST(date_trunc('month', CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS load_month, item_id,
       count(*) AS ratings, avg(rating) AS mean_rating, coalesce(stddev_samp(rating), 0.0) AS stddev_rating,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(rated_at) > {LATE_AFTER_SECONDS * 1_000_000}) AS late_rows,
       count(*) FILTER (WHERE rated_at IS NULL) AS undated_rows
FROM clean GROUP BY ALL""")

COLD_START_COVERAGE_SQL = _q.with_ctes(_q.LATEST_FACTORS, """
versions AS (SELECT model_name, version FROM latest_users UNION SELECT model_name, version FROM latest_items),
m AS (SELECT DISTINCT user_id FROM members),
t AS (SELECT DISTINCT item_id FROM titles)""", body="""
SELECT v.model_name, v.version,
  (SELECT count(*) FROM m) AS members,
  (SELECT count(*) FROM m JOIN latest_users u ON u.id = m.user_id
    WHERE u.model_name = v.model_name AND u.version = v.version) AS members_scored,
  (SELECT count(*) FROM t) AS titles,
  (SELECT count(*) FROM t JOIN latest_items i ON i.id = t.item_id
    WHERE i.model_name = v.model_name AND i.version = v.version) AS titles_scored,
  (SELECT count(*) FROM ratings) AS rating_rows,
  (SELECT count(*) FROM ratings r
     JOIN latest_users u ON u.id = r.user_id AND u.model_name = v.model_name AND u.version = v.version
     JOIN latest_items i ON i.id = r.item_id AND i.model_name = v.model_name AND i.version = v.version) AS rating_rows_scored
FROM versions v""")

MODEL_VERSION_DRIFT_SQL = f"""
WITH v AS (
  SELECT version FROM (SELECT DISTINCT version FROM user_factors WHERE model_name = 'demo')
  JOIN (SELECT DISTINCT version FROM item_factors WHERE model_name = 'demo') USING (version)
  ORDER BY version DESC LIMIT 2
),
top AS (
  SELECT u.version, u.user_id, i.item_id,
         row_number() OVER (PARTITION BY u.version, u.user_id
                            ORDER BY {_q.dot("CAST(u.features AS DOUBLE[])", "CAST(i.features AS DOUBLE[])")} DESC, i.item_id) AS rank
  FROM user_factors u JOIN item_factors i ON i.model_name = u.model_name AND i.version = u.version
  WHERE u.model_name = 'demo' AND u.version IN (SELECT version FROM v)
  QUALIFY rank <= 10
),
lo AS (SELECT min(version) AS old, max(version) AS new FROM v)
SELECT 'demo' AS model_name, a.user_id, lo.old AS from_version, lo.new AS to_version,
       count(b.item_id) AS kept,
       coalesce(bool_or(a.rank = 1 AND b.rank = 1), false) AS same_first
FROM top a CROSS JOIN lo
LEFT JOIN top b ON b.user_id = a.user_id AND b.item_id = a.item_id AND b.version = lo.old
WHERE a.version = lo.new AND (SELECT count(*) FROM v) = 2
  AND a.user_id IN (SELECT user_id FROM top WHERE version = lo.old)
GROUP BY a.user_id, lo.old, lo.new"""

FORECAST_HINDSIGHT_SQL = _q.with_ctes(_q.LATEST_FACTORS, PARSED_REQUESTS, VALIDATED_REQUESTS, _q.CLEAN_RATINGS, f"""
saved AS (
  SELECT model_name, version, greatest(u.at, i.at) AS at
  FROM (SELECT model_name, version, max(saved_at) AS at FROM user_factors GROUP BY ALL) u
  JOIN (SELECT model_name, version, max(saved_at) AS at FROM item_factors GROUP BY ALL) i USING (model_name, version)
),
served AS (
  SELECT v.request_id, v.received_at, v.name AS model_name, v.user_id, v.item_id, max(s.version) AS version
  FROM validated v JOIN saved s ON s.model_name = v.name AND s.at <= v.received_at
  WHERE v.route = '{Q.FORECAST}' AND v.status IN ('ok', 'unknown_id') GROUP BY ALL
),
scored AS (
  SELECT s.*, {_q.dot("CAST(u.features AS DOUBLE[])", "CAST(i.features AS DOUBLE[])")} AS score
  FROM served s JOIN user_factors u USING (model_name, version, user_id) JOIN item_factors i USING (model_name, version, item_id)
),
judged AS (
  SELECT *, (SELECT c.rating FROM clean c WHERE c.user_id = s.user_id AND c.item_id = s.item_id AND c.rated_at > s.received_at
             ORDER BY c.rated_at, c.rating LIMIT 1) AS outcome
  FROM scored s
)""", body="""
SELECT model_name, version, CAST(date_trunc('month', received_at) AS DATE) AS month, count(*) AS forecasts, count(outcome) AS judged,
       sqrt(avg((score - outcome) * (score - outcome))) AS rmse, avg(score - outcome) AS mean_error
FROM judged GROUP BY ALL""")

SEGMENT_SEPARATION_SQL = _q.with_ctes(_q.LATEST_FACTORS, _q.LATEST_CENTERS, f"""
vectors AS (
  SELECT 'seg_users' AS segments, id, features FROM latest_users WHERE model_name = 'seg'
  UNION ALL SELECT 'seg_items', id, features FROM latest_items WHERE model_name = 'seg'
),
placed AS (
  SELECT v.segments, v.id, v.features, {_q.nearest("v.features", "l.centers")}.c AS cluster
  FROM vectors v JOIN center_lists l ON l.model_name = v.segments
),
apart AS (
  SELECT a.segments, a.id, a.cluster, b.cluster AS other, sum({_q.sq_dist("a.features", "b.features")}) AS total, count(*) AS n
  FROM placed a JOIN placed b USING (segments) GROUP BY ALL
),
sides AS (
  SELECT segments, id, cluster, max(total / nullif(n - 1, 0)) FILTER (WHERE other = cluster) AS a, min(total / n) FILTER (WHERE other <> cluster) AS b
  FROM apart GROUP BY ALL
),
judged AS (SELECT *, CASE WHEN a IS NULL OR b IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS s FROM sides)""", body="""
SELECT segments AS model_name, cluster, count(*) AS members, avg(s) AS silhouette, count(*) FILTER (WHERE s < 0) AS misplaced
FROM judged GROUP BY ALL""")
