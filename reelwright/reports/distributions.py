"""Exact statistics over all films: correlations and outliers."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.columns import alias_columns, make_struct
from reelwright.functions.numbers import correlation
from reelwright.operators.quantiles import exact_quantiles
from reelwright.operators.running import cumulative_sum, with_running
from reelwright.workspace import materialize

METRICS = (
    "budget_musd",
    "popularity",
    "revenue_musd",
    "runtime",
    "vote_average",
    "vote_count",
)


def _with_ranks(films: DataFrame, num_metrics: int) -> DataFrame:
    """Return one row per film and non-null ``metric``, with its ``value`` and ``ranks``.

    ``ranks[j]`` is the value's average rank among films where metric ``j`` is also non-null. The distinct
    values are sorted once and reused for every pair of metrics.
    """
    long_df = films.select(
        "id", "values", F.posexplode("values").alias("metric", "value")
    ).dropna(subset="value")
    tie_counts = {f"ties_{j}": F.count(F.col("values")[j]) for j in range(num_metrics)}
    counts_df = long_df.groupBy("metric", "value").agg(*alias_columns(tie_counts))
    running_df = with_running(
        counts_df,
        ["value"],
        ["metric"],
        **{f"last_{name}": cumulative_sum(name) for name in tie_counts},
    )
    ranks = F.array(
        *(F.col(f"last_{name}") - (F.col(name) - 1) / 2 for name in tie_counts)
    )
    return long_df.drop("values").join(
        running_df.select("metric", "value", ranks.alias("ranks")), ["metric", "value"]
    )


def correlate(films: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of ``metrics``, over films where both are non-null."""
    values_df = materialize(
        films.select("id", F.array(*metrics).cast("array<double>").alias("values"))
    )

    def pivot_metric(index: int, expression: str) -> str:
        return f"max(if(metric = {index}, {expression}, NULL))"

    def build_point(a: int, b: int) -> Column:
        x = pivot_metric(a, "value")
        y = pivot_metric(b, "value")
        ranks = f"{pivot_metric(a, f'ranks[{b}]')} AS x_rank, {pivot_metric(b, f'ranks[{a}]')} AS y_rank"
        return F.expr(
            f"if({x} IS NULL OR {y} IS NULL, NULL, struct({x} AS x, {y} AS y, {ranks}))"
        )

    pairs = list(combinations(range(len(metrics)), 2))
    # Add a placeholder row with null metrics so that every pair appears even when the input is empty.
    ranked_df = _with_ranks(values_df, len(metrics)).unionByName(
        films.sparkSession.range(0, 1, 1, 1), allowMissingColumns=True
    )
    per_film_df = ranked_df.groupBy("id").agg(
        F.array(*(build_point(a, b) for a, b in pairs)).alias("points")
    )
    points_df = per_film_df.select(F.posexplode("points").alias("pair", "point"))
    stats_df = points_df.groupBy("pair").agg(
        F.count("point.x").alias("film_count"),
        correlation("point.x", "point.y").alias("pearson"),
        correlation("point.x_rank", "point.y_rank").alias("spearman"),
    )
    names = F.get(F.lit([[metrics[a], metrics[b]] for a, b in pairs]), "pair")
    return stats_df.select(
        names[0].alias("metric_a"),
        names[1].alias("metric_b"),
        "film_count",
        "pearson",
        "spearman",
    )


def return_outliers(films: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find films whose ln(revenue / budget) is over ``iqr_multiplier`` IQRs outside their decade's Q1-Q3 range."""
    is_valid = (
        F.isnotnull("decade") & (F.col("budget_musd") > 0) & (F.col("revenue_musd") > 0)
    )
    log_return = F.log(F.try_divide("revenue_musd", "budget_musd")).alias("log_return")
    returns_df = materialize(
        films.filter(is_valid).select("id", "title", "decade", log_return)
    )
    # Safe to broadcast: years have four digits, so there are at most 1,000 decades.
    quartiles_df = F.broadcast(
        exact_quantiles(returns_df, ["decade"], "log_return", {"q1": 25, "q3": 75})
    )
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    lower_fence = F.col("q1") - margin
    upper_fence = F.col("q3") + margin
    exceeded_fence = F.when(
        F.col("log_return") > upper_fence,
        make_struct(side=F.lit("high"), fence=upper_fence),
    ).when(
        F.col("log_return") < lower_fence,
        make_struct(side=F.lit("low"), fence=lower_fence),
    )
    outliers_df = (
        returns_df.join(quartiles_df, "decade")
        .withColumn("passed", exceeded_fence)
        .filter(F.isnotnull("passed"))
    )
    return outliers_df.select(
        "id", "title", "decade", "passed.side", "log_return", "passed.fence"
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise correlations of budget, revenue, runtime, votes, rating and popularity across all films."""
    return correlate(load_films(spark, data_dir, *METRICS))


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report films whose revenue-to-budget ratio is an outlier for their decade."""
    return return_outliers(
        load_films(spark, data_dir, "title", "decade", "budget_musd", "revenue_musd")
    )
