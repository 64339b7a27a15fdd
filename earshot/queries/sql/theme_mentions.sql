-- One row per scored review and theme keyword in its text.
-- uses: review_facts
SELECT r.*, keyword AS theme, theme_category
FROM review_facts r JOIN theme_keywords ON contains(lower(review_text), keyword)
