-- Each reviewed row with its seller's overall track record.
-- uses: reviewed_rows, seller_records
SELECT order_id, review_score, seller_id,
       seller_order_count, seller_avg_review, seller_avg_delivery_time, seller_negative_pct
FROM reviewed_rows
LEFT JOIN seller_records USING (seller_id)
