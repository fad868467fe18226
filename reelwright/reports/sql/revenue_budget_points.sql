-- All eligible films. They are the sample while there are at most 10,000.
SELECT id, budget_musd, revenue_musd FROM {{films}} WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL
