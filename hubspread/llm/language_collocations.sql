WITH clauses AS (
    SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')) AS clause
        FROM documents
    )
),
counts AS (
    SELECT lang, part, count(*) AS f
    FROM (
        SELECT lang, unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS part
        FROM clauses, range(1, 5) AS sizes (size)
    )
    GROUP BY ALL
),
frequent AS (FROM counts WHERE f >= 30),
absorbed AS (
    SELECT inside.lang, inside.part
    FROM frequent longer, range(1, 4) AS starts (start), range(2, 4) AS sizes (size), frequent inside
    WHERE inside.lang = longer.lang AND inside.part = longer.part[start:start + size - 1]
      AND len(inside.part) < len(longer.part) AND 100 * longer.f >= 80 * inside.f
),
cuts AS (
    SELECT whole.lang, array_to_string(whole.part, ' ') AS phrase, whole.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (FROM frequent ANTI JOIN absorbed USING (lang, part)) whole, range(1, 4) AS places (k),
         frequent head, frequent tail
    WHERE k < len(whole.part) AND head.lang = whole.lang AND head.part = whole.part[:k]
      AND tail.lang = whole.lang AND tail.part = whole.part[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.part ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(part) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
