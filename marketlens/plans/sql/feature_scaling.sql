-- The numeric inputs standardised by the training rows' mean and population deviation.
-- uses: filled_rows
SELECT id.*,
       (COLUMNS(* EXCLUDE (id)) - avg(if(id.split = 'train', COLUMNS(* EXCLUDE (id)), NULL)) OVER ())
       / coalesce(nullif(stddev_pop(if(id.split = 'train', COLUMNS(* EXCLUDE (id)), NULL)) OVER (), 0), 1)
FROM (
    SELECT struct_pack(order_id, is_negative_review, split) AS id,
           * EXCLUDE (order_id, is_negative_review, split, payment_type, product_category, customer_state, seller_state)
    FROM filled_rows
)
