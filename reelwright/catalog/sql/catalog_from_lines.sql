WITH records AS (
    SELECT * FROM {{line_records}} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, line_id DESC) = 1
)
SELECT * FROM {{catalog_entries}}
