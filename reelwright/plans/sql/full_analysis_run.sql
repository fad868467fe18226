WITH objects AS (SELECT request_id, doc FROM {{deciding_attempts}} WHERE outcome = 'landed'),
records AS (
    SELECT * FROM {{typed_objects}} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_id DESC) = 1
),
films AS (
    SELECT *, revenue_musd - budget_musd AS profit,
    CASE WHEN budget_musd >= 10 THEN revenue_musd / budget_musd END AS roi
    FROM {{catalog_entries}}
),
top_directors AS (
    SELECT sum(revenue_musd) AS revenue_musd
    FROM (SELECT trim(unnest(string_split(director, '|')), ' ') AS name, revenue_musd FROM films)
    WHERE name <> '' GROUP BY name ORDER BY 1 DESC NULLS LAST LIMIT 10
)
SELECT 'landed' AS output, count(*) AS row_count, NULL::DOUBLE AS revenue_musd FROM objects
UNION ALL SELECT 'catalog', count(*), sum(revenue_musd) FROM films
UNION ALL SELECT 'kpi_rankings', count(*), NULL FROM {{kpi_lists}}
UNION ALL SELECT 'search_genre_cast', count(*), sum(revenue_musd) FROM films
    WHERE regexp_matches(genres, 'Science Fiction|Sci-Fi') AND genres LIKE '%Action%'
        AND "cast" ILIKE '%dorvath kelzimor%'
UNION ALL SELECT 'search_cast_director', count(*), sum(revenue_musd) FROM films
    WHERE "cast" ILIKE '%ysolme vrandith%' AND director ILIKE '%quovrin thaxelby%'
UNION ALL SELECT 'franchise_vs_standalone', count(DISTINCT belongs_to_collection IS NULL), NULL FROM films
UNION ALL SELECT 'franchise_success', count(DISTINCT belongs_to_collection), sum(revenue_musd) FROM films
    WHERE belongs_to_collection IS NOT NULL
UNION ALL SELECT 'director_success', count(*), sum(revenue_musd) FROM top_directors
UNION ALL SELECT 'revenue_budget_points', least(count(budget_musd + revenue_musd), 10000), NULL FROM films
UNION ALL SELECT 'roi_by_genre', count(DISTINCT nullif(trim(genre, ' '), '')), NULL
    FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM films WHERE roi IS NOT NULL)
UNION ALL SELECT 'popularity_rating_points', least(count(vote_average + popularity), 10000), NULL FROM films
UNION ALL SELECT 'yearly_box_office', count(DISTINCT coalesce(year(release_date), 0)), sum(revenue_musd) FROM films
UNION ALL SELECT 'franchise_mean_revenue', count(DISTINCT belongs_to_collection IS NULL), NULL FROM films
