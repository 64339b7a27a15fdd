WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, gram, count(*) AS f
    FROM (
        SELECT lang, unnest(flatten([
            [words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)] FOR size IN [1, 2, 3]])) AS gram
        FROM worded)
    GROUP BY ALL
), candidates AS (
    SELECT lang, gram, f AS a FROM counts WHERE len(gram) > 1 AND f >= 10
), holders AS (
    SELECT lang, unnest([gram[1:2], gram[2:3]]) AS gram, a FROM candidates WHERE len(gram) = 3
), cuts AS (
    SELECT c.lang, c.gram, c.a, head.f AS l, rest.f AS r, c.k,
        (1000000::HUGEINT * c.a * c.a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.gram = c.gram[1:c.k]
    JOIN counts rest ON rest.lang = c.lang AND rest.gram = c.gram[c.k + 1:]
    ANTI JOIN holders h ON h.lang = c.lang AND h.gram = c.gram AND 100 * h.a >= 50 * c.a
), weakest AS (
    SELECT *, array_to_string(gram, ' ') AS phrase FROM cuts
    QUALIFY row_number() OVER (PARTITION BY lang, gram ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM worded GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
