-- Indicators of the payment types seen in training, without the first.
-- uses: filled_rows
SELECT order_id, split, payment_type,
       list_transform(levels, lambda level: 'payment_type_' || level) AS indicator_names,
       list_transform(levels, lambda level: (level = payment_type)::INT) AS indicators
FROM (
    SELECT *, (SELECT coalesce(list_sort(list(DISTINCT payment_type)), [])[2:]
               FROM filled_rows WHERE split = 'train') AS levels
    FROM filled_rows
)
