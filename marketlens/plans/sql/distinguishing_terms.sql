-- The words whose mean TF-IDF weight differs most between one-star and five-star reviews.
-- uses: review_text_clean
WITH docs AS MATERIALIZED (SELECT *, row_number() OVER () AS doc, count(*) OVER () AS n FROM review_text_clean),
counts AS (
    SELECT doc, review_score, n, term, count(*) AS term_count
    FROM (SELECT *, unnest(string_split(clean_text, ' ')) AS term FROM docs)
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, ln((1 + n) / (1 + count(*))) + 1 AS idf
    FROM counts
    GROUP BY term, n
    HAVING count(*) BETWEEN 10 AND 0.8 * n
    ORDER BY sum(term_count) DESC, term
    LIMIT 500
),
weights AS (
    SELECT review_score, term, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY doc)) AS weight
    FROM counts JOIN vocabulary USING (term)
),
means AS (
    SELECT *, mean_one_star - mean_five_star AS difference
    FROM (
        SELECT term,
               sum(if(review_score = 1, weight, 0))
                   / (SELECT nullif(count(*), 0) FROM docs WHERE review_score = 1) AS mean_one_star,
               sum(if(review_score = 5, weight, 0))
                   / (SELECT nullif(count(*), 0) FROM docs WHERE review_score = 5) AS mean_five_star
        FROM weights
        GROUP BY term
    )
    WHERE difference IS NOT NULL
)
SELECT 'one_star' AS side, (row_number() OVER (ORDER BY difference DESC, term))::INT AS term_rank, *
FROM means QUALIFY term_rank <= 15
UNION ALL
SELECT 'five_star', (row_number() OVER (ORDER BY difference, term))::INT AS term_rank, *
FROM means QUALIFY term_rank <= 15
