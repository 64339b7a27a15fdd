-- Each cleaned review with the catalogue product whose name best matches its own.
-- uses: clean_reviews
WITH spelled AS (
    SELECT product_name,
        trim(regexp_replace(lower(replace(product_name, 'İ', 'i' || chr(775))), '[\t-\r\x85\p{Z}]+', ' ', 'g')) AS plain
    FROM (SELECT product_name FROM clean_reviews UNION SELECT product_name FROM products)),
matches AS (
    SELECT s.product_name, p.product_name AS catalogue_name, brand, product_category AS catalogue_category,
        CASE WHEN s.product_name = p.product_name THEN 'exact' WHEN s.plain = p.plain THEN 'spelling'
             ELSE 'extended' END AS kind
    FROM spelled s JOIN (FROM products JOIN spelled USING (product_name)) p ON starts_with(s.plain || ' ', p.plain || ' ')
    QUALIFY row_number() OVER (
        PARTITION BY s.product_name ORDER BY kind != 'exact', length(p.plain) DESC, p.product_name) = 1)
SELECT id, product_name, coalesce(kind, 'unmatched') AS match_kind, catalogue_name, brand, catalogue_category,
    product_category != catalogue_category AS category_differs
FROM clean_reviews LEFT JOIN matches USING (product_name)
