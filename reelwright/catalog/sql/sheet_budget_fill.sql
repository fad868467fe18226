WITH votes AS (
    SELECT f.id, f.title, s.budget, s.budget_musd, count(*) AS votes
    FROM {{films}} AS f
    JOIN {{typed_sheets}} AS s ON lower(trim(f.title, ' ')) = lower(trim(s.title, ' '))
        AND f.release_date = s.release_date
    WHERE f.budget_musd IS NULL AND trim(f.title, ' ') <> '' AND s.budget > 0
    GROUP BY ALL
)
SELECT id, title, count(*) AS offers, first(budget_musd ORDER BY votes DESC, budget) AS budget_musd
FROM votes GROUP BY id, title
