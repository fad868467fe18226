WITH metrics AS (SELECT original_language, budget_musd, revenue_musd, roi, vote_average, popularity FROM {{films}})
SELECT
    CASE WHEN grouping(original_language) = 1 THEN 'all' ELSE 'language' END AS scope,
    original_language, metric, list(value ORDER BY value) AS sorted_values
FROM metrics UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (original_language))))
GROUP BY GROUPING SETS ((metric, original_language), (metric))
