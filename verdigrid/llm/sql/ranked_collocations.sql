-- Each language's 2000 most tightly bound phrases of 2 to 5 words that occur 100 times,
-- from separate counts of the n-grams of every length.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang),
common AS MATERIALIZED (
    SELECT lang, array_to_string(words[first:first + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT lang, words, unnest(range(1, len(words) + 1)) AS first FROM split), range(1, 6) sizes(size)
    WHERE first + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 100
),
cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS cut
    FROM common c
    WHERE NOT EXISTS (
        FROM common longer
        WHERE longer.lang = c.lang AND longer.size > c.size AND longer.f >= c.f
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
),
scored AS (
    SELECT c.lang, c.phrase, a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN totals USING (lang)
    JOIN common head ON head.lang = c.lang AND head.phrase = array_to_string(words[:cut], ' ')
    JOIN common rest ON rest.lang = c.lang AND rest.phrase = array_to_string(words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
