"""Approximate summaries that avoid sorting or shuffling every value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.columns import make_struct
from reelwright.functions.numbers import roi
from reelwright.reports.genres import explode_genres

QUANTILE_METRICS = ("budget_musd", "revenue_musd", "roi", "vote_average", "popularity")
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def language_percentiles(
    films: DataFrame,
    metrics: Sequence[str] = QUANTILE_METRICS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each metric per original language and overall. Values are not interpolated."""
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = [
        make_struct(
            metric=F.lit(name),
            value_count=F.count(name),
            values=F.percentile_approx(name, fractions, QUANTILE_ACCURACY),
        )
        for name in metrics
    ]
    scope = F.when(F.grouping("original_language") == 1, "all").otherwise("language")
    return (
        films.rollup("original_language")
        .agg(scope.alias("scope"), F.array(*sketches).alias("sketches"))
        .select("scope", "original_language", F.inline("sketches"))
        .select("*", F.posexplode("values").alias("place", "value"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "place"))
        .select(
            "scope", "original_language", "metric", "percentile", "value_count", "value"
        )
    )


def people_per_genre(films: DataFrame) -> DataFrame:
    """Count films and estimate distinct people per genre and decade. Genre subtotals have a null decade.

    Subtotals are computed by merging the per-decade sketches, so the credits are read only once.
    """
    credits_df = explode_genres(films.filter(F.isnotnull("decade"))).select(
        "genre", "decade", F.posexplode_outer("person_ids").alias("place", "person_id")
    )
    sketches_df = credits_df.groupBy("genre", "decade").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("films"),
        F.hll_sketch_agg("person_id", SKETCH_BITS).alias("sketch"),
    )
    return sketches_df.groupingSets(
        [["genre", "decade"], ["genre"]], "genre", "decade"
    ).agg(
        F.sum("films").alias("film_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"),
    )


def frequent_actors(films: DataFrame, share_denominator: int = 10_000) -> DataFrame:
    """Return actors with at least ``1 / share_denominator`` of all appearances (at most ``share_denominator`` rows).

    Counts are partially aggregated in each task before the shuffle. This costs little more than a sketch
    and gives exact results.
    """
    appearances_df = films.select(F.explode("actor_ids").alias("person_id"))
    counts_df = appearances_df.groupBy("person_id").agg(
        F.count("*").alias("appearances")
    )
    with_total_df = counts_df.withColumn(
        "total_appearances", films.agg(F.sum(F.size("actor_ids"))).scalar()
    )
    return with_total_df.filter(
        F.col("appearances") * share_denominator >= F.col("total_appearances")
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of budget, revenue, ROI, rating and popularity, per original language and overall."""
    films = load_films(
        spark,
        data_dir,
        "original_language",
        "budget_musd",
        "revenue_musd",
        "vote_average",
        "popularity",
    )
    return language_percentiles(films.withColumn("roi", roi()))


def approx_people_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people credited in each genre, per decade and overall."""
    return people_per_genre(
        load_films(spark, data_dir, "genres", "decade", "person_ids")
    )


def approx_frequent_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequently cast actors and their film counts."""
    return frequent_actors(load_films(spark, data_dir, "actor_ids"))
