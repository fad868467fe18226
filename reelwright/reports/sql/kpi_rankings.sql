WITH films AS (
    SELECT id, title, budget_musd, revenue_musd, profit, roi, vote_count, vote_average, popularity FROM {{films}}
)
SELECT * FROM {{kpi_lists}}
