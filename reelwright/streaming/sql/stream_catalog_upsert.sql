SELECT id, record_id, fetched_at, title, budget_musd, revenue_musd, vote_count, vote_average, popularity FROM {{films}}
