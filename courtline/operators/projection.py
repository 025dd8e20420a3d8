"""Points projections: learned from past seasons, stored, and applied to games before they are played.

A player's form is what earlier seasons tell: points a game over the career and in
the last season, both drawn towards the mean of all players where games are few,
and playing time. A linear regression learns from every past season how form
turned into points in the season after. The model is a folder with the regression
and the form of all players, so scoring needs no past records.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import has_label
from courtline.session import checkpoint_root

# Games of an average player that every player's own games are mixed with.
PRIOR_GAMES = 5
FORM = ["career_points", "recent_points", "recent_minutes"]
# With fewer past rows than this, the form is used as it is.
LEAST_ROWS = 200


def season_form(records: DataFrame) -> DataFrame:
    """Form of each player after each season: source_person_id, after (the season's label) and the ``FORM`` columns."""
    seasons = records.groupBy("source_person_id", F.col("season_label").alias("after")).agg(
        F.count("*").alias("games"), F.sum("points").alias("points"), F.sum(F.col("minutes_played_seconds") / 60).alias("minutes")
    )
    # One row a season, so the means of everyone up to each season are a short window.
    everyone = seasons.groupBy("after").agg(*(F.sum(c).alias(f"all_{c}") for c in ("games", "points", "minutes")))
    so_far = Window.partitionBy(F.lit(0)).orderBy("after").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("all_games").over(so_far)
    means = everyone.select("after", *((F.sum(f"all_{c}").over(so_far) / total).alias(f"mean_{c}") for c in ("points", "minutes")))
    career = Window.partitionBy("source_person_id").orderBy("after").rowsBetween(Window.unboundedPreceding, 0)

    def drawn(total, games, mean):
        return (total + PRIOR_GAMES * F.col(mean)) / (games + PRIOR_GAMES)

    return seasons.join(means, "after").select(
        "source_person_id", "after",
        drawn(F.sum("points").over(career), F.sum("games").over(career), "mean_points").alias("career_points"),
        drawn(F.col("points"), F.col("games"), "mean_points").alias("recent_points"),
        drawn(F.col("minutes"), F.col("games"), "mean_minutes").alias("recent_minutes"),
    )


def fit_points_model(records: DataFrame, before: str, path: str) -> None:
    """Learn from the records of seasons before ``before`` and store the model in the new folder ``path``.

    Each season's records are explained by the form that players had when they
    last played before it; newcomers are expected to score what newcomers did.
    Records with a blank season label take no part. ``path`` gets two tables:
    players (form by player) and regression (one row of weights).
    """
    spark = records.sparkSession
    past = records.filter(has_label(F.col("season_label")) & (F.col("season_label") < before))
    following = F.lead("after").over(Window.partitionBy("source_person_id").orderBy("after"))
    checkpoint_root(spark)
    form = season_form(past).withColumn("season_label", following).checkpoint()
    form.filter("season_label is null").drop("season_label", "after").write.parquet(f"{path}/players")

    mean, opening = past.agg(F.coalesce(F.avg("points"), F.lit(0.0)), F.min("season_label")).first()
    debuts = form.groupBy("source_person_id").agg(F.min("after").alias("season_label")).filter(F.col("season_label") > opening)
    debuts = past.join(debuts, ["source_person_id", "season_label"]).agg(F.count("*"), F.avg("points")).first()
    newcomer = debuts[1] if debuts[0] >= LEAST_ROWS else mean

    rows = past.join(form.filter("season_label is not null").drop("after"), ["source_person_id", "season_label"])
    rows = VectorAssembler(inputCols=FORM, outputCol="form").transform(rows.select(*FORM, F.col("points").cast("double").alias("points")))
    weights = [0.0, 1.0, 0.0, 0.0]
    if rows.count() >= LEAST_ROWS:
        fitted = LinearRegression(featuresCol="form", labelCol="points", regParam=0.01).fit(rows)
        weights = [fitted.intercept, *fitted.coefficients.tolist()]
    schema = ", ".join(f"{name} double" for name in ("newcomer", "intercept", *FORM))
    spark.createDataFrame([(newcomer, *weights)], schema).coalesce(1).write.parquet(f"{path}/regression")


def project_points(lineups: DataFrame, path: str) -> DataFrame:
    """Add projected_points to ``lineups(source_person_id, ...)`` by the model stored in ``path``.

    A projection depends on the player alone. It is never null, NaN or negative.
    """
    spark = lineups.sparkSession
    weights = spark.read.parquet(f"{path}/regression").first()
    expected = F.lit(weights["intercept"])
    for name in FORM:
        expected += F.col(name) * weights[name]
    projected = F.greatest(F.coalesce(expected, F.lit(weights["newcomer"])), F.lit(0.0))
    players = spark.read.parquet(f"{path}/players")
    return lineups.join(players, "source_person_id", "left").withColumn("projected_points", projected).drop(*FORM)
