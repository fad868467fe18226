"""Revenue rankings for directors and actors, and per-director film history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.columns import alias_columns
from reelwright.functions.lists import explode_people, split_names
from reelwright.functions.numbers import from_money_units, money_total, to_money_units
from reelwright.operators.ranking import top_rows
from reelwright.operators.running import sum_preceding, with_running


def _rank_by_revenue(totals: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by total revenue. The first column identifies the person and breaks ties."""
    person_col, *other_cols = totals.columns
    top = top_rows(totals, [F.desc_nulls_last("total_revenue_musd"), person_col], limit)
    return top.select(person_col, "position", *other_cols)


def rank_directors(films: DataFrame, limit: int = 10) -> DataFrame:
    """Rank director names by total revenue. Each occurrence of a name is credited with the film's full revenue."""
    credits = films.select(
        F.explode(split_names("director")).alias("director"),
        "revenue_musd",
        "vote_average",
    )
    totals = credits.groupBy("director").agg(
        F.count("*").alias("total_movies_directed"),
        money_total("revenue_musd").alias("total_revenue_musd"),
        F.avg("vote_average").alias("mean_rating"),
    )
    return _rank_by_revenue(totals, limit)


def rank_actors(films: DataFrame, limit: int = 100) -> DataFrame:
    """Rank actors by total film revenue. Expects a ``roles`` array of structs with ``id``, ``leads`` and ``name``."""
    is_counted = F.col("counts")
    totals = (
        explode_people(films, "roles")
        .groupBy(F.col("entry.id").alias("person_id"))
        .agg(
            F.max("entry.name").alias("name"),
            F.count_if(is_counted).alias("film_count"),
            F.count_if(is_counted & F.col("entry.leads")).alias("lead_count"),
            money_total(F.when(is_counted, F.col("revenue_musd"))).alias(
                "total_revenue_musd"
            ),
            F.avg(F.when(is_counted, F.col("vote_average"))).alias("mean_rating"),
        )
    )
    return _rank_by_revenue(totals, limit)


def compute_director_history(films: DataFrame) -> DataFrame:
    """Return one row per director and dated film, with the count and averages of the director's earlier releases."""
    credits = films.filter(F.isnotnull("release_date")).withColumn(
        "director_id", F.explode("director_ids")
    )
    aggregations = {
        "films": F.count("*"),
        "earned": F.sum(to_money_units("revenue_musd")),
        "earners": F.count("revenue_musd"),
        "points": F.sum("vote_average"),
        "rated": F.count("vote_average"),
    }
    # Each day's totals go in a separate row that sorts after its films, so running sums exclude same-day releases.
    daily_totals = credits.groupBy("director_id", "release_date").agg(
        *alias_columns(aggregations)
    )
    output_cols = ["director_id", "id", "release_date", "revenue_musd"]
    running_totals = with_running(
        credits.select(*output_cols).unionByName(
            daily_totals, allowMissingColumns=True
        ),
        order=["release_date", F.asc_nulls_last("id")],
        group=["director_id"],
        **{f"prior_{name}": sum_preceding(name) for name in aggregations},
    )
    return running_totals.filter(F.isnotnull("id")).select(
        *output_cols,
        F.coalesce("prior_films", F.lit(0)).alias("prior_films"),
        from_money_units(F.try_divide("prior_earned", "prior_earners")).alias(
            "prior_mean_revenue_musd"
        ),
        F.try_divide("prior_points", "prior_rated").alias("prior_mean_rating"),
    )


def director_success(
    spark: SparkSession, data_dir: str, limit: int = 10, catalog: str | None = None
) -> DataFrame:
    """Return the top directors by total revenue, with film count and mean rating."""
    films = load_films(
        spark, data_dir, "director", "revenue_musd", "vote_average", catalog=catalog
    )
    return rank_directors(films, limit)


def actor_success(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top actors by total film revenue, grouped by person id."""
    lead_flags = F.transform(
        "credits.cast.order", lambda billing_order: billing_order == 0
    )
    roles = F.arrays_zip(
        *alias_columns(
            {"id": "credits.cast.id", "leads": lead_flags, "name": "credits.cast.name"}
        )
    )
    return rank_actors(
        load_films(spark, data_dir, "revenue_musd", "vote_average", roles=roles), limit
    )


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film with its director's film count, mean revenue and mean rating before its release."""
    return compute_director_history(
        load_films(
            spark,
            data_dir,
            "director_ids",
            "release_date",
            "revenue_musd",
            "vote_average",
        )
    )
