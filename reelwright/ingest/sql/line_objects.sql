-- Every landed line, with its text as `doc` if that is one JSON object.
SELECT *, CASE WHEN json_valid(line) AND ltrim(line, e' \t\r\n') LIKE '{%' THEN line::JSON END AS doc FROM movie_lines
