"""Small datasets for charts. A warning is logged when a chart has no data."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.columns import make_struct
from reelwright.functions.lists import split_names
from reelwright.functions.numbers import money_mean, money_total, roi
from reelwright.operators.ranking import rank_all, stable_sample
from reelwright.reports.franchises import is_franchise
from reelwright.workspace import checkpoint_counted

log = logging.getLogger(__name__)

MAX_POINTS = 10_000


class Grid(NamedTuple):
    x: str
    x_width: float
    y: str
    y_width: float


SCATTER_GRIDS = {
    "revenue_budget": Grid("budget_musd", 5, "revenue_musd", 25),
    "popularity_rating": Grid("vote_average", 0.25, "popularity", 2),
}


def _warn_if_empty(chart: str, df: DataFrame, row_count: int) -> DataFrame:
    if not row_count:
        log.warning("Nothing to draw for the chart of %s", chart)
    return df


def scatter_points(
    films: DataFrame, x: str, y: str, size: int = MAX_POINTS
) -> DataFrame:
    """Return a uniform, deterministic sample of up to ``size`` films with non-null ``x`` and ``y``."""
    sample_df = stable_sample(films.select("id", x, y).dropna(), "id", size)
    return _warn_if_empty(f"{y} against {x}", *checkpoint_counted(sample_df))


def genre_roi_bars(films: DataFrame) -> DataFrame:
    """Rank genres by mean ROI, lowest first. Genres repeated within a film are not deduplicated."""
    mean_roi_df = (
        films.filter(roi().isNotNull())
        .select(F.explode(split_names("genres")).alias("genre"), roi().alias("roi"))
        .groupBy("genre")
        .agg(F.avg("roi").alias("avg_roi"))
    )
    ranked_df = _warn_if_empty(
        "ROI by genre", *rank_all(mean_roi_df, ["avg_roi", "genre"])
    )
    return ranked_df.select("genre", F.col("position").cast("int"), "avg_roi")


def yearly_revenue_line(films: DataFrame) -> DataFrame:
    """Sum revenue per release year, sorted by year. Films without a date come first, under a null year."""
    totals_df = films.groupBy(F.year("release_date").alias("release_year")).agg(
        money_total("revenue_musd").alias("total_revenue_musd")
    )
    return _warn_if_empty(
        "the yearly box office", *checkpoint_counted(totals_df.orderBy("release_year"))
    )


def franchise_revenue_bars(films: DataFrame) -> DataFrame:
    """Compute mean revenue for the ``Franchise`` and ``Standalone`` categories."""
    label = F.when(is_franchise(), "Franchise").otherwise("Standalone")
    mean_revenue_df = films.groupBy(label.alias("is_franchise")).agg(
        money_mean("revenue_musd").alias("avg_revenue")
    )
    return _warn_if_empty(
        "franchise against standalone revenue", *checkpoint_counted(mean_revenue_df)
    )


def density_cells(
    films: DataFrame, grids: Mapping[str, Grid] = SCATTER_GRIDS
) -> DataFrame:
    """Bin films into a 2D histogram for each grid. A value on a boundary falls in the upper bin."""
    points = [
        make_struct(
            chart=F.lit(chart),
            x_cell=F.floor(F.col(grid.x) / grid.x_width),
            y_cell=F.floor(F.col(grid.y) / grid.y_width),
            x=grid.x,
            y=grid.y,
        )
        for chart, grid in grids.items()
    ]
    return (
        films.select(F.inline(F.array(*points)))
        .dropna()
        .groupBy("chart", "x_cell", "y_cell")
        .agg(
            F.count("*").alias("film_count"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
        )
    )


def revenue_budget_points(
    spark: SparkSession,
    data_dir: str,
    size: int = MAX_POINTS,
    catalog: str | None = None,
) -> DataFrame:
    """Sample films for the scatter plot of revenue against budget."""
    axes = ("budget_musd", "revenue_musd")
    return scatter_points(
        load_films(spark, data_dir, *axes, catalog=catalog), *axes, size
    )


def popularity_rating_points(
    spark: SparkSession,
    data_dir: str,
    size: int = MAX_POINTS,
    catalog: str | None = None,
) -> DataFrame:
    """Sample films for the scatter plot of popularity against rating."""
    axes = ("vote_average", "popularity")
    return scatter_points(
        load_films(spark, data_dir, *axes, catalog=catalog), *axes, size
    )


def roi_by_genre(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Return the mean ROI per genre, lowest first, for the bar chart."""
    return genre_roi_bars(
        load_films(
            spark, data_dir, "genres", "budget_musd", "revenue_musd", catalog=catalog
        )
    )


def yearly_box_office(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Return the total revenue per release year, for the line chart."""
    return yearly_revenue_line(
        load_films(spark, data_dir, "release_date", "revenue_musd", catalog=catalog)
    )


def franchise_mean_revenue(
    spark: SparkSession, data_dir: str, catalog: str | None = None
) -> DataFrame:
    """Return the mean revenue of franchise and standalone films, for the bar chart."""
    return franchise_revenue_bars(
        load_films(
            spark, data_dir, "belongs_to_collection", "revenue_musd", catalog=catalog
        )
    )


def scatter_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per grid cell for both scatter plots, using the full dataset instead of a sample."""
    return density_cells(
        load_films(
            spark, data_dir, "budget_musd", "revenue_musd", "vote_average", "popularity"
        )
    )
