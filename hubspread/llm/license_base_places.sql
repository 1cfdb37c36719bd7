-- The places of the base phrases, which the scan's other labels never change.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
openings AS (
    SELECT doc_id, start, concat_ws(' ', word, lead(word, 1) OVER ahead, lead(word, 2) OVER ahead,
                                    lead(word, 3) OVER ahead, '') AS opening
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY start)
),
places AS (
    SELECT doc_id, start, label
    FROM openings
    JOIN (VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
                 ('cc by nc ', 'cc-by-nc')) AS phrases (phrase, label) ON starts_with(opening, phrase)
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
