WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS MATERIALIZED (
    SELECT doc_id, item_id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS length,
        unnest(list_transform(range(1, len(words) - length + 2), lambda i: words[i:i + length - 1])) AS phrase
    FROM split
    WHERE NOT is_document AND len(words) > 0
), phrases AS (
    SELECT doc_id, start, following[1:length] AS phrase
    FROM (
        SELECT doc_id, start,
            list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split WHERE is_document)
    ) JOIN (SELECT DISTINCT length FROM windows) ON length <= len(following)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + length)) AS place FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE is_document
