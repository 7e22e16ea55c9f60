-- The 27 numeric and four categorical model inputs without gaps.
-- uses: filled_rows
SELECT * EXCLUDE (split) FROM filled_rows
