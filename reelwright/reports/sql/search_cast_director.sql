SELECT
    id, row_number() OVER (ORDER BY vote_average DESC NULLS LAST, id) AS position,
    title, director, vote_average, revenue_musd
FROM {{films}}
WHERE contains(lower("cast"), 'ysolme vrandith') AND contains(lower(director), 'quovrin thaxelby')
