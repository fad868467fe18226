SELECT
    conv_id,
    count(*) AS n_turns,
    sha256(string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY place)) AS turns_sha256,
    sum(length(trained_on))::BIGINT AS loss_chars,
    sha256(string_agg(trained_on, '' ORDER BY place)) AS loss_sha256
FROM (
    SELECT
        *,
        CASE WHEN role = 'assistant' THEN coalesce(text, '') ELSE '' END AS trained_on,
        row_number() OVER (ORDER BY turn NULLS LAST, role NULLS FIRST, text NULLS FIRST) AS place
    FROM conversations
)
GROUP BY conv_id
