WITH returns AS (
    SELECT id, title, decade, ln(revenue_musd / budget_musd) AS log_return
    FROM {{films}} WHERE decade IS NOT NULL AND budget_musd > 0 AND revenue_musd > 0
),
quartiles AS (
    SELECT
        decade,
        list(log_return ORDER BY log_return)[(count(*) + 3) // 4] AS q1,
        list(log_return ORDER BY log_return)[(3 * count(*) + 3) // 4] AS q3
    FROM returns GROUP BY decade
),
fences AS (SELECT decade, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles)
SELECT
    id, title, decade, CASE WHEN log_return > high THEN 'high' ELSE 'low' END AS side, log_return,
    CASE WHEN log_return > high THEN high ELSE low END AS fence
FROM returns JOIN fences USING (decade) WHERE log_return NOT BETWEEN low AND high
