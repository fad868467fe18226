"""Genre reports: top-grossing films, decade rollups, co-occurrence and ROI distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.lists import distinct_names
from reelwright.functions.numbers import money_total, roi
from reelwright.operators.quantiles import cumulative_counts, value_at_percent
from reelwright.operators.ranking import top_per_group


def explode_genres(films: DataFrame, with_total: bool = False) -> DataFrame:
    """Explode to one row per film and distinct ``genre``. ``with_total`` adds a null-genre row for each film."""
    genres = distinct_names("genres")
    return films.withColumn(
        "genre",
        F.explode(F.array_append(genres, F.lit(None)) if with_total else genres),
    )


def top_grossing(films: DataFrame, limit: int = 3) -> DataFrame:
    """Return the highest-grossing films per genre and year, with each group's film count as ``contenders``."""
    keys = ["genre", "release_year"]
    exploded_df = explode_genres(films.dropna(subset=["revenue_musd", "release_year"]))
    top_df = top_per_group(exploded_df, keys, [F.desc("revenue_musd"), "id"], limit)
    counts_df = exploded_df.groupBy(*keys).agg(F.count("*").alias("contenders"))
    return top_df.join(counts_df, keys).select(
        *keys, "position", "id", "title", "revenue_musd", "contenders"
    )


def roll_up_decades(films: DataFrame) -> DataFrame:
    """Aggregate count, revenue and rating by genre and decade. Subtotals and the grand total count each film once."""
    all_decades = F.grouping("decade") == 1
    all_genres = F.isnull("genre")
    level = (
        F.when(all_genres & all_decades, "all")
        .when(all_genres, "decade")
        .when(all_decades, "genre")
        .otherwise("genre_decade")
    )
    grouped = explode_genres(films, with_total=True).groupingSets(
        [["genre", "decade"], ["genre"]], "genre", "decade"
    )
    return grouped.agg(
        level.alias("level"),
        F.count("*").alias("film_count"),
        money_total("revenue_musd").alias("total_revenue_musd"),
        F.avg("vote_average").alias("mean_rating"),
    ).select(
        "level", "genre", "decade", "film_count", "total_revenue_musd", "mean_rating"
    )


def genre_combinations(films: DataFrame) -> DataFrame:
    """Compute the film count, ``lift`` and mean ROI for each pair of co-occurring genres.

    Films are pre-aggregated by genre set, so pairs are generated once per distinct set.
    """
    genre_sets_df = (
        films.groupBy(F.array_sort(distinct_names("genres")).alias("names"))
        .agg(
            F.count("*").alias("films"),
            F.count(roi()).alias("roi_films"),
            F.sum(roi()).alias("roi_sum"),
        )
        .filter(F.size("names") > 0)
    )
    exploded_df = genre_sets_df.select(
        "*", F.posexplode("names").alias("place", "genre_a")
    )
    pairs_df = (
        exploded_df.withColumn(
            "genre_b", F.explode(F.slice("names", F.col("place") + 2, F.size("names")))
        )
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum("films").alias("film_count"),
            F.sum("roi_films").alias("roi_films"),
            F.try_divide(F.sum("roi_sum"), F.sum("roi_films")).alias("avg_roi"),
        )
    )
    genre_counts_df = exploded_df.groupBy("genre_a").agg(F.sum("films").cast("double"))
    films_with_genres = genre_sets_df.agg(F.sum("films").cast("double")).scalar()
    lift = (
        F.col("film_count") * films_with_genres / (F.col("films_a") * F.col("films_b"))
    )
    return (
        pairs_df.join(genre_counts_df.toDF("genre_a", "films_a"), "genre_a")
        .join(genre_counts_df.toDF("genre_b", "films_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "film_count",
            lift.alias("lift"),
            "roi_films",
            "avg_roi",
        )
    )


def roi_quartiles(films: DataFrame) -> DataFrame:
    """Compute each genre's exact ROI minimum, quartiles and maximum, and the share of films that lost money."""
    counts_df = cumulative_counts(
        explode_genres(films.withColumn("roi", roi())), ["genre"], "roi"
    )
    loss_count = F.sum(F.when(F.col("roi") < 1, F.col("frequency")).otherwise(0))
    return counts_df.groupBy("genre").agg(
        F.sum("frequency").alias("film_count"),
        F.min("roi").alias("min_roi"),
        value_at_percent("roi", 25).alias("q1_roi"),
        value_at_percent("roi", 50).alias("median_roi"),
        value_at_percent("roi", 75).alias("q3_roi"),
        F.max("roi").alias("max_roi"),
        (loss_count / F.sum("frequency")).alias("loss_share"),
    )


def top_films_per_genre_year(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Report the highest-grossing films per genre and release year."""
    return top_grossing(
        load_films(spark, data_dir, "title", "genres", "release_year", "revenue_musd"),
        limit,
    )


def genre_decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report film count, revenue and rating by genre and decade, with subtotals."""
    return roll_up_decades(
        load_films(spark, data_dir, "genres", "decade", "revenue_musd", "vote_average")
    )


def genre_pair_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the co-occurrence count, lift and mean ROI for each genre pair."""
    return genre_combinations(
        load_films(spark, data_dir, "genres", "budget_musd", "revenue_musd")
    )


def roi_quartiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact ROI distribution per genre, for a box plot."""
    return roi_quartiles(
        load_films(spark, data_dir, "genres", "budget_musd", "revenue_musd")
    )
