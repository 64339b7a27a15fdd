-- The sentences of every cleaned review.
-- uses: clean_reviews
SELECT id, product_name, unnest(string_split(
    regexp_replace(review_text, '([.!?])[\t-\r\x85\p{Z}]+', '\1' || chr(57344), 'g'), chr(57344))) AS sentence
FROM clean_reviews
