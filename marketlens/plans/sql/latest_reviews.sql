-- Each order's latest review and its number of reviews.
SELECT *, count(*) OVER (PARTITION BY order_id) AS review_count
FROM order_reviews
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC,
             review_score DESC NULLS LAST, review_comment_message DESC NULLS LAST
) = 1
