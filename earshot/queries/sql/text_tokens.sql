-- Each token of each text with its valence, which is null unless it is an opinion word.
-- uses: texts
WITH pieces AS (
    SELECT text_no, unnest(parts) AS piece, generate_subscripts(parts, 1) AS position
    FROM (
        SELECT text_no, list_filter(
            string_split_regex(text, '[\t-\r\x85\p{Z}]+'), lambda part: length(part) > 1) AS parts
        FROM texts)),
stripped AS (
    SELECT text_no, position,
        regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core,
        if(length(core) < 3, piece, core) AS written,
        lower(written) AS token,
        regexp_matches(written, '\p{Lu}') AND NOT regexp_matches(written, '\p{Ll}') AS capitals
    FROM pieces),
described AS (
    SELECT text_no, position, token, kind, weight,
        if(capitals AND NOT bool_and(capitals) OVER whole, 0.733, 0) AS shout,
        min(position) FILTER (token = 'but') OVER whole AS first_but
    FROM stripped LEFT JOIN lexicon USING (token)
    WINDOW whole AS (PARTITION BY text_no)),
effects AS (
    SELECT *,
        if(kind = 'booster', weight + shout, 0) AS boost,
        if(kind = 'negation' OR (kind IS NULL AND contains(token, 'n''t')), -0.74, 1)::DOUBLE AS factor
    FROM described),
context AS (
    SELECT *,
        lag(boost, 1, 0) OVER ordered AS boost1, lag(factor, 1, 1) OVER ordered AS factor1,
        lag(boost, 2, 0) OVER ordered AS boost2, lag(factor, 2, 1) OVER ordered AS factor2,
        lag(boost, 3, 0) OVER ordered AS boost3, lag(factor, 3, 1) OVER ordered AS factor3
    FROM effects
    WINDOW ordered AS (PARTITION BY text_no ORDER BY position)),
steps AS (
    SELECT *,
        CASE WHEN kind = 'word' THEN weight + sign(weight) * shout END AS own,
        (own + if(own < 0, -boost1, boost1)) * factor1 AS after1,
        (after1 + if(after1 < 0, -boost2, boost2) * 0.95) * factor2 AS after2,
        (after2 + if(after2 < 0, -boost3, boost3) * 0.9) * factor3 AS after3
    FROM context)
SELECT text_no, position, token,
    after3 * CASE WHEN position < first_but THEN 0.5 WHEN position > first_but THEN 1.5 ELSE 1 END AS valence
FROM steps
