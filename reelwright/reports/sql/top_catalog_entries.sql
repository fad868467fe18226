SELECT *, revenue_musd - budget_musd AS profit, revenue_musd / budget_musd AS roi
FROM {{catalog_build}} WHERE budget_musd >= 10 ORDER BY roi DESC NULLS LAST, id LIMIT 10
