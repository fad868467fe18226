WITH records AS {{latest_records}}
SELECT * FROM {{catalog_entries}}
