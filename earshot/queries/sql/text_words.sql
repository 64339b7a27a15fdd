-- The meaningful words and word pairs of each text.
-- uses: texts
WITH split AS (
    -- A run of endings goes as a whole, except that an ending stays if the letter n follows it.
    SELECT text, string_split_regex(
        -- Unicode lower-cases the dotted capital I to two code points, which lower() here does not.
        regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))),
            '(?:n''t|''(?:s|m|d|re|ve|ll))(?:''(?:s|m|d|re|ve|ll))*($|[^\p{L}\p{N}])', ' \1', 'g'),
        '[\t-\r\x85\p{Z}?!,;:()\[\]{}"…—@#$%&*<>|]') AS pieces
    FROM texts),
stop AS (SELECT coalesce(list(word), []) AS words FROM stop_words),
kept AS (
    SELECT text, list_filter(
        flatten(list_transform(pieces,
            lambda piece: if(rtrim(piece, '.') = 'cannot', ['can', 'not'], [rtrim(piece, '.')]))),
        lambda word: word SIMILAR TO '\p{L}{3,}' AND NOT list_contains(words, word)) AS tokens
    FROM split, stop)
SELECT text, tokens, list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) AS bigrams
FROM kept
