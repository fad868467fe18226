-- Every landed line with its record values.
WITH objects AS {{line_objects}}
SELECT * FROM {{typed_objects}}
