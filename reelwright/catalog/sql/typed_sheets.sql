-- Every sheet row with its numbers and date read.
WITH numbers AS (
    SELECT
        title, genres, director,
        CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}') AND release_date >= '0001'
            THEN try_cast(release_date AS DATE) END AS release_date,
        [
            CASE WHEN regexp_full_match(n, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(n AS DOUBLE))
                THEN try_cast(n AS DOUBLE) END
            FOR n IN [budget, revenue, runtime, vote_count, vote_average, popularity]
        ] AS n
    FROM movie_sheets
)
SELECT
    title, release_date, genres, director,
    n[1] AS budget,
    round(nullif(n[1], 0) / 100) / 10000 AS budget_musd,
    round(nullif(n[2], 0) / 100) / 10000 AS revenue_musd,
    nullif(n[3], 0) AS runtime,
    n[4] AS vote_count,
    CASE WHEN n[4] IS DISTINCT FROM 0 THEN n[5] END AS vote_average,
    n[6] AS popularity
FROM numbers
