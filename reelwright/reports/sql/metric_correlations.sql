WITH metrics AS (
    SELECT
        id, budget_musd, popularity, revenue_musd, runtime::DOUBLE AS runtime, vote_average,
        vote_count::DOUBLE AS vote_count
    FROM {{films}}
    UNION ALL BY NAME SELECT 0 AS id WHERE NOT EXISTS {{films}}
),
cells AS (SELECT * FROM metrics UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (id))))),
points AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells AS a JOIN cells AS b ON a.id = b.id AND a.metric < b.metric
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_x + count(*) OVER by_x) / 2 + 0 * x AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 + 0 * y AS y_rank
    FROM points
    WINDOW by_x AS (PARTITION BY metric_a, metric_b ORDER BY x NULLS LAST),
        by_y AS (PARTITION BY metric_a, metric_b ORDER BY y NULLS LAST)
)
SELECT
    metric_a, metric_b, count(x) AS film_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM ranked GROUP BY metric_a, metric_b
