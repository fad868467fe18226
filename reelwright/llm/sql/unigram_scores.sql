-- The token counts and the baseline that accompany the language model's scores.
WITH tokens AS (
    SELECT doc_id, {{id_checksum}} % 10 = 0 AS held_out, unnest(list_append(words, ' end')) AS token
    FROM {{document_words}}
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS v FROM counts)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    sum(log10((coalesce(c, 0) + 0.1)::DOUBLE / (train_tokens + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
