-- How the reviews are laid out changes none of the filtered figures.
-- uses: filtered_kpis
SELECT * FROM filtered_kpis
