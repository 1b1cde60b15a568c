WITH texts AS (
    SELECT doc_id, training,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, training, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE training GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS total, count(*) AS kinds FROM counts
)
SELECT doc_id, training, count(*) AS n_tokens, count(uses) AS n_known, total AS train_tokens,
       sum(log10((coalesce(uses, 0) + 0.5)::DOUBLE / (total + 0.5 * (kinds + 1))::DOUBLE)) AS score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, training, total
