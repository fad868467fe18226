SELECT c.* REPLACE (
    CASE WHEN len(r.genres) > 0 THEN [e.name FOR e IN r.genres] END AS genres,
    CASE WHEN len(r.production_companies) > 0 THEN [e.name FOR e IN r.production_companies] END AS production_companies,
    CASE WHEN len(r.production_countries) > 0 THEN [e.name FOR e IN r.production_countries IF e.name IS NOT NULL]
    END AS production_countries,
    CASE WHEN len(r.spoken_languages) > 0 THEN [e.english_name FOR e IN r.spoken_languages] END AS spoken_languages,
    CASE WHEN len(r.credits.cast) > 0 THEN [e.name FOR e IN r.credits.cast] END AS "cast",
    CASE WHEN len(r.credits.crew) > 0 THEN [e.name FOR e IN r.credits.crew IF e.job = 'Director'] END AS director,
    CASE WHEN len(r.origin_country) > 0 THEN [e FOR e IN r.origin_country IF e IS NOT NULL] END AS origin_country
)
FROM {{catalog_build}} AS c JOIN {{latest_records}} AS r ON c.id = r.id
