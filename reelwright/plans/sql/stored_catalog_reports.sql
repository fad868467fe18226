WITH reports AS (
    SELECT 'kpi_rankings' AS report, ranking || '|' || position AS item, * EXCLUDE (ranking, position, title)
    FROM {{kpi_rankings with films=catalog_films}}
    UNION ALL BY NAME SELECT 'search_genre_cast' AS report, id::VARCHAR AS item, * EXCLUDE (title, genres)
    FROM {{search_genre_cast with films=catalog_films}}
    UNION ALL BY NAME SELECT 'search_cast_director' AS report, id::VARCHAR AS item, * EXCLUDE (title, director)
    FROM {{search_cast_director with films=catalog_films}}
    UNION ALL BY NAME SELECT 'franchise_vs_standalone' AS report, is_franchise::VARCHAR AS item, * EXCLUDE is_franchise
    FROM {{franchise_vs_standalone with films=catalog_films}}
    UNION ALL BY NAME SELECT 'franchise_success' AS report, * RENAME (belongs_to_collection AS item)
    FROM {{franchise_success with films=catalog_films}}
    UNION ALL BY NAME SELECT 'director_success' AS report, * RENAME (director AS item)
    FROM {{director_success with films=catalog_films}}
    UNION ALL BY NAME SELECT 'roi_by_genre' AS report, * RENAME (genre AS item)
    FROM {{roi_by_genre with films=catalog_films}}
    UNION ALL BY NAME
    SELECT 'yearly_box_office' AS report, coalesce(release_year::VARCHAR, 'unknown') AS item, total_revenue_musd
    FROM {{yearly_box_office with films=catalog_films}}
    UNION ALL BY NAME SELECT 'franchise_mean_revenue' AS report, * RENAME (is_franchise AS item)
    FROM {{franchise_mean_revenue with films=catalog_films}}
),
measures(report, names) AS (
    VALUES
        ('kpi_rankings', ['metric_value', 'budget_musd', 'revenue_musd']),
        ('search_genre_cast', ['position', 'vote_average', 'revenue_musd']),
        ('search_cast_director', ['position', 'vote_average', 'revenue_musd']),
        ('franchise_vs_standalone', ['mean_revenue', 'median_roi', 'mean_budget', 'mean_popularity', 'mean_rating']),
        ('franchise_success', [
            'position', 'count_movies', 'total_budget_musd', 'mean_budget_musd', 'total_revenue_musd',
            'mean_revenue_musd', 'mean_rating'
        ]),
        ('director_success', ['position', 'total_movies_directed', 'total_revenue_musd', 'mean_rating']),
        ('roi_by_genre', ['position', 'avg_roi']),
        ('yearly_box_office', ['total_revenue_musd']),
        ('franchise_mean_revenue', ['avg_revenue'])
),
figures AS (
    FROM (SELECT report, item, id, COLUMNS(* EXCLUDE (report, item, id))::DOUBLE FROM reports)
    UNPIVOT INCLUDE NULLS (number FOR measure IN (COLUMNS(* EXCLUDE (report, item, id))))
)
SELECT
    report, item, measure, id AS movie_id,
    CASE WHEN measure <> 'median_roi' THEN number END AS value,
    CASE WHEN measure = 'median_roi' THEN number END AS estimate
FROM figures JOIN measures USING (report) WHERE list_contains(names, measure)
