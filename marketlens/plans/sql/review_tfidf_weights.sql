-- Unit-length TF-IDF weights over the 3000 commonest words and word pairs.
-- uses: review_text_clean
WITH docs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS doc, count(*) OVER () AS n, string_split(clean_text, ' ') AS words
    FROM review_text_clean
),
counts AS (
    SELECT doc, review_id, order_id, n, term, count(*) AS term_count
    FROM (SELECT *, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term FROM docs)
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, ln((1 + n) / (1 + count(*))) + 1 AS idf
    FROM counts
    GROUP BY term, n
    HAVING count(*) BETWEEN 5 AND 0.8 * n
    ORDER BY sum(term_count) DESC, term
    LIMIT 3000
)
SELECT review_id, order_id, term, term_count,
       term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY doc)) AS weight
FROM counts
JOIN vocabulary USING (term)
