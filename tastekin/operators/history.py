"""Point-in-time rating averages, for replaying serving requests without leaking future data.

Each event is converted to a delta at its arrival time. Deltas and requests are then merged into one
timeline per scope (user, movie and global), where running totals give the state at each request.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastekin.operators.feed import WITHDRAWN, valid_events
from tastekin.operators.ratings import RATING_KEY
from tastekin.scaling.skew import compute_running_totals
from tastekin.sources.scratch import materialize

_SCOPES_EXPR = (
    "stack(3, 'global', 0L, 'user', user_id, 'movie', movie_id) AS (scope, id)"
)


def compute_point_in_time_averages(
    requests: DataFrame, ratings: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the global mean and the user's and movie's rating count and mean per ``request_id``.

    ``ratings`` must have one row per user and movie. Each request sees that snapshot updated by the
    events received strictly before its ``requested_at``. A user or movie with no ratings falls back
    to the global mean.
    """
    deltas = (
        ratings.selectExpr(
            *RATING_KEY, "timestamp(NULL) AS at", "1 AS ratings", "rating AS stars"
        )
        .unionByName(_compute_rating_deltas(ratings, feed))
        .selectExpr(_SCOPES_EXPR, "at", "ratings", "stars")
        .groupBy("scope", "id", "at")
        .agg(F.sum("ratings").alias("ratings"), F.sum("stars").alias("stars"))
    )
    request_rows = requests.selectExpr(
        _SCOPES_EXPR, "requested_at AS at", "0L AS ratings", "0D AS stars", "request_id"
    )
    timeline = deltas.unionByName(
        request_rows.filter("id IS NOT NULL"), allowMissingColumns=True
    )
    sort_order = [F.asc_nulls_first("at"), F.asc_nulls_last("request_id")]
    timeline = materialize(timeline, "timeline")
    running_totals = compute_running_totals(
        timeline, ["scope", "id"], sort_order, ["ratings", "stars"]
    )

    def build_scope_agg(scope: str, value_expr: str) -> str:
        return f"max({value_expr}) FILTER (WHERE scope = '{scope}' AND ratings > 0)"

    global_mean = build_scope_agg("global", "try_divide(stars, ratings)")
    agg_exprs = [f"{global_mean} AS global_mean"]
    for scope in ("user", "movie"):
        agg_exprs.append(
            f"ifnull({build_scope_agg(scope, 'ratings')}, 0) AS {scope}_ratings"
        )
        agg_exprs.append(
            f"ifnull({build_scope_agg(scope, 'try_divide(stars, ratings)')}, {global_mean}) {scope}_mean"
        )
    return (
        running_totals.filter("request_id IS NOT NULL")
        .groupBy("request_id")
        .agg(*map(F.expr, agg_exprs))
    )


def _compute_rating_deltas(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the change in count (``ratings``) and sum (``stars``) per key and arrival time."""
    events = (
        valid_events(feed)
        .groupBy(*RATING_KEY, F.col("received_at").alias("at"))
        .agg(F.expr("max(struct(rated_at, event_id, rating)) AS event"))
        .join(ratings, RATING_KEY, "left")
    )
    arrival_window = Window.partitionBy(*RATING_KEY).orderBy("at")
    effective_ratings = events.withColumn(
        "new", F.max("event").over(arrival_window)["rating"]
    )
    previous_rating = F.coalesce(
        F.lag("new").over(arrival_window), "rating", F.lit(WITHDRAWN)
    )
    count_delta_expr = f"int(new <> {WITHDRAWN}) - int(old <> {WITHDRAWN}) AS ratings"
    changes = effective_ratings.withColumn("old", previous_rating).filter("new <> old")
    return changes.selectExpr(*RATING_KEY, "at", count_delta_expr, "new - old AS stars")
