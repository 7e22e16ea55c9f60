-- Payments per order; the type is that of the first payment that has one.
SELECT order_id,
       sum(payment_value) AS total_payment_value,
       max(payment_installments) AS payment_installments,
       first(payment_type ORDER BY payment_sequential, payment_type)
           FILTER (payment_type IS NOT NULL) AS payment_type,
       max(payment_sequential) AS payment_methods_count
FROM order_payments
GROUP BY order_id
