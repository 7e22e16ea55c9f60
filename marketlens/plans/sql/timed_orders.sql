-- The orders with their five times parsed; anything but a valid yyyy-MM-dd HH:mm:ss is null.
SELECT order_id, customer_id, order_status,
       times[1] AS order_purchase_timestamp,
       times[2] AS order_approved_at,
       times[3] AS order_delivered_carrier_date,
       times[4] AS order_delivered_customer_date,
       times[5] AS order_estimated_delivery_date,
       epoch(times[4] - times[1]) / 86400 AS delivery_time_days,
       epoch(times[5] - times[1]) / 86400 AS estimated_delivery_days,
       epoch(times[4] - times[5]) / 86400 AS delivery_delta_days,
       coalesce(times[4] > times[5], false)::INT AS is_late
FROM (
    SELECT *, list_transform(
        [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date],
        lambda t: if(strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = t, try_cast(t AS TIMESTAMP), NULL)
    ) AS times
    FROM market_orders
)
