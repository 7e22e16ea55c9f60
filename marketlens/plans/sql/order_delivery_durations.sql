-- Each order's times, durations and lateness.
-- uses: timed_orders
SELECT * EXCLUDE (customer_id, order_status) FROM timed_orders
