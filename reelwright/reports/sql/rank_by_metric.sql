WITH films AS {{films}},
lists(setting, position, id, title, metric_value) AS (
    SELECT 'shortest', row_number() OVER (ORDER BY runtime NULLS LAST, id), id, title, runtime::DOUBLE FROM films
    UNION ALL
    SELECT 'big_budget_roi', row_number() OVER (ORDER BY roi DESC NULLS LAST, id), id, title, roi
    FROM films WHERE budget_musd >= 50
    UNION ALL
    SELECT 'well_voted_worst', row_number() OVER (ORDER BY vote_average NULLS LAST, id), id, title, vote_average
    FROM films WHERE vote_count >= 1000
    UNION ALL
    SELECT 'profit_unknown_first', row_number() OVER (ORDER BY profit NULLS FIRST, id), id, title, profit FROM films
)
SELECT * REPLACE (position::INTEGER AS position)
FROM lists WHERE position <= CASE WHEN setting = 'profit_unknown_first' THEN 10 ELSE 100 END
