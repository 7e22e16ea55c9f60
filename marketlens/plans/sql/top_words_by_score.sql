-- The hundred most frequent words of one-star and of five-star reviews.
-- uses: review_text_clean
SELECT review_score, (row_number() OVER (PARTITION BY review_score ORDER BY count(*) DESC, word))::INT AS word_rank,
       word, count(*) AS occurrences
FROM (SELECT review_score, unnest(string_split(clean_text, ' ')) AS word FROM review_text_clean)
WHERE review_score IN (1, 5)
GROUP BY review_score, word
QUALIFY word_rank <= 100
