SELECT id, title, budget_musd, revenue_musd, profit, roi FROM {{films}}
