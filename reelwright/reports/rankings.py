"""Top-N and bottom-N film rankings."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.build import build_catalog
from reelwright.catalog.films import load_films
from reelwright.catalog.quality import ARCHIVE_ORDER
from reelwright.functions.columns import all_of
from reelwright.functions.numbers import ROI_MIN_BUDGET_MUSD, profit, roi
from reelwright.operators.ranking import top_per_group, top_rows
from reelwright.sources.tables import read_table

MIN_VOTES = 10

_MAX_BROADCAST_WINNERS = 100_000


@dataclass(frozen=True)
class Ranking:
    """Settings for selecting the top ``limit`` films by ``metric``: a numeric column, ``profit`` or ``roi``.

    Films below ``min_budget`` or ``min_votes`` are excluded. Nulls sort last unless ``nulls_first`` is set, and
    ties are broken by ascending id.
    """

    metric: str
    ascending: bool = False
    limit: int = 10
    min_budget: float | None = None
    min_votes: int | None = None
    nulls_first: bool = False

    def derived_columns(self) -> dict[str, Column]:
        """Return the derived columns this ranking needs. ``min_budget``, if set, is also the ROI budget threshold."""
        if self.metric == "roi":
            return {
                "profit": profit(),
                "roi": roi() if self.min_budget is None else roi(self.min_budget),
            }
        return {"profit": profit()} if self.metric == "profit" else {}

    def value(self) -> Column:
        return self.derived_columns().get(self.metric, F.col(self.metric))

    def competes(self) -> Column:
        thresholds = {"budget_musd": self.min_budget, "vote_count": self.min_votes}
        return all_of(
            F.col(name) >= threshold
            for name, threshold in thresholds.items()
            if threshold is not None
        )

    def order(self) -> list[Column]:
        if self.ascending:
            sort_fn = F.asc_nulls_first if self.nulls_first else F.asc_nulls_last
        else:
            sort_fn = F.desc_nulls_first if self.nulls_first else F.desc_nulls_last
        return [sort_fn(self.metric), F.asc("id")]


KPI_RANKINGS = {
    "highest_revenue": Ranking("revenue_musd"),
    "highest_budget": Ranking("budget_musd"),
    "highest_profit": Ranking("profit"),
    "lowest_profit": Ranking("profit", ascending=True),
    "highest_roi": Ranking("roi", min_budget=ROI_MIN_BUDGET_MUSD),
    "lowest_roi": Ranking("roi", ascending=True, min_budget=ROI_MIN_BUDGET_MUSD),
    "most_voted": Ranking("vote_count"),
    "highest_rated": Ranking("vote_average", min_votes=MIN_VOTES),
    "lowest_rated": Ranking("vote_average", ascending=True, min_votes=MIN_VOTES),
    "most_popular": Ranking("popularity"),
}
REVIEW_RANKINGS = {
    "shortest": Ranking("runtime", ascending=True, limit=100),
    "big_budget_roi": Ranking("roi", min_budget=50, limit=100),
    "well_voted_worst": Ranking(
        "vote_average", ascending=True, min_votes=1000, limit=100
    ),
    "profit_unknown_first": Ranking("profit", ascending=True, nulls_first=True),
}


def rank_films(films: DataFrame, ranking: Ranking) -> DataFrame:
    """Return the top films for ``ranking`` in order, with all input columns plus its derived columns."""
    eligible_films = films.filter(ranking.competes()).withColumns(
        ranking.derived_columns()
    )
    return eligible_films.orderBy(*ranking.order()).limit(ranking.limit)


def kpi_list(films: DataFrame, name: str, **overrides) -> DataFrame:
    """Compute one of ``KPI_RANKINGS`` with optional overrides, e.g. ``kpi_list(films, "highest_roi", limit=5)``."""
    return rank_films(films, replace(KPI_RANKINGS[name], **overrides))


@cache
def _values_and_sort_keys(*rankings: Ranking) -> tuple[Column, Column]:
    """Build arrays of each ranking's metric value and ascending sort key. The key is null for ineligible films."""
    values = [ranking.value().cast("double") for ranking in rankings]
    sort_keys = []
    for ranking, value in zip(rankings, values):
        null_sentinel = F.lit(float("-inf") if ranking.nulls_first else float("inf"))
        sort_keys.append(
            F.when(
                ranking.competes(),
                F.coalesce(value if ranking.ascending else -value, null_sentinel),
            )
        )
    return F.array(*values), F.array(*sort_keys)


def rank_many(
    films: DataFrame, rankings: Mapping[str, Ranking], *output_cols: str
) -> DataFrame:
    """Compute several rankings from one scan of ``films``.

    Returns ``ranking``, ``position``, ``id``, ``metric_value`` and ``output_cols``. Each film is exploded into one
    row per ranking, so only the ranking index, sort key and id are sorted. The other columns are joined back
    onto the top rows.
    """
    values, sort_keys = _values_and_sort_keys(*rankings.values())
    exploded = films.select("id", F.posexplode(sort_keys).alias("list", "sort_key"))
    limits = [ranking.limit for ranking in rankings.values()]
    ranked = top_per_group(
        exploded.filter(F.isnotnull("sort_key")),
        ["list"],
        ["sort_key", "id"],
        max(limits),
    )
    top = ranked.filter(F.col("position") <= F.get(F.lit(limits), "list"))
    return films.join(
        F.broadcast(top) if sum(limits) <= _MAX_BROADCAST_WINNERS else top, "id"
    ).select(
        F.get(F.lit(list(rankings)), "list").alias("ranking"),
        *("position", "id", F.get(values, "list").alias("metric_value"), *output_cols),
    )


def kpi_lists(films: DataFrame) -> DataFrame:
    """Compute all of ``KPI_RANKINGS`` as a single DataFrame."""
    ranked = rank_many(films, KPI_RANKINGS, "title", "budget_musd", "revenue_musd")
    return ranked.select(
        "ranking",
        "position",
        "id",
        "title",
        "metric_value",
        "budget_musd",
        "revenue_musd",
    )


def weighted_ratings(
    films: DataFrame,
    limit: int = 250,
    prior_votes: int = 100,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Rank films by Bayesian average, adding ``prior_votes`` votes at the mean rating of all eligible films."""
    eligible = films.filter(
        F.isnotnull("vote_average") & (F.col("vote_count") >= min_votes)
    )
    global_mean = eligible.agg(F.avg("vote_average")).scalar()
    votes = F.col("vote_count").cast("double")
    weighted_rating = (votes * F.col("vote_average") + prior_votes * global_mean) / (
        votes + prior_votes
    )
    top = top_rows(
        eligible.withColumn("weighted_rating", weighted_rating),
        [F.desc("weighted_rating"), "id"],
        limit,
    )
    return top.select(
        "id", "position", "title", "vote_count", "vote_average", "weighted_rating"
    )


def kpi_rankings(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Compute the ten KPI rankings, covering revenue, budget, profit, ROI, votes, rating and popularity."""
    columns = (
        "title",
        "budget_musd",
        "revenue_musd",
        "vote_count",
        "vote_average",
        "popularity",
    )
    return kpi_lists(load_films(spark, data_dir, *columns, catalog=catalog))


def rank_by_metric(
    spark: SparkSession,
    data_dir: str,
    metric: str | None = None,
    ascending: bool = False,
    limit: int = 10,
    min_budget: float | None = None,
    min_votes: int | None = None,
    nulls_first: bool = False,
    catalog: str | None = None,
) -> DataFrame:
    """Rank films by a metric, with configurable sort direction, thresholds, null ordering and limit.

    Without ``metric``, compute the four ``REVIEW_RANKINGS``: shortest runtime, highest ROI among big-budget films,
    lowest rating among films with many votes, and lowest profit with nulls first.
    """
    custom_ranking = Ranking(
        metric, ascending, limit, min_budget, min_votes, nulls_first
    )
    rankings = {metric: custom_ranking} if metric else REVIEW_RANKINGS
    stored_metrics = [
        ranking.metric for ranking in rankings.values() if not ranking.derived_columns()
    ]
    columns = dict.fromkeys(
        ["title", "budget_musd", "revenue_musd", "vote_count", *stored_metrics]
    )
    ranked = rank_many(
        load_films(spark, data_dir, *columns, catalog=catalog), rankings, "title"
    )
    return ranked.select(
        F.col("ranking").alias("setting"), "position", "id", "title", "metric_value"
    )


def weighted_rating_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 250 films by weighted rating, which shrinks ratings with few votes toward the global mean."""
    return weighted_ratings(
        load_films(spark, data_dir, "title", "vote_count", "vote_average")
    )


def top_catalog_entries(
    spark: SparkSession, data_dir: str, ranking: str = "highest_roi", limit: int = 10
) -> DataFrame:
    """Return the full catalog rows for the films in one KPI ranking, in rank order."""
    return kpi_list(
        build_catalog(read_table(spark, data_dir, "movies"), ARCHIVE_ORDER),
        ranking,
        limit=limit,
    )
