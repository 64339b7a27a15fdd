-- One row per scored review and aspect with a keyword in its text.
-- uses: review_facts
SELECT DISTINCT r.*, aspect
FROM review_facts r JOIN aspect_keywords ON contains(lower(review_text), keyword)
