WITH earners AS (
    SELECT release_year, revenue_musd, list_distinct([e.id FOR e IN raw_companies]) AS companies
    FROM {{films}} WHERE release_year IS NOT NULL AND revenue_musd > 0
),
portions AS (
    SELECT release_year, unnest(companies) AS company_id, revenue_musd / len(companies) AS portion FROM earners
)
SELECT
    release_year, company_id, count(*) AS film_count, sum(portion) AS revenue_musd,
    sum(portion) / sum(sum(portion)) OVER (PARTITION BY release_year) AS share
FROM portions GROUP BY release_year, company_id
