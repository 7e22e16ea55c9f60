-- Figures per state, placed at the state's capital.
-- uses: reviewed_rows
SELECT customer_state,
       count(*) AS orders,
       round(sum(total_price), 2) AS revenue,
       round(avg(review_score)::DECIMAL(30, 11), 2)::DOUBLE AS avg_review,
       round(avg(100 * is_negative_review)::DECIMAL(30, 11), 2)::DOUBLE AS negative_pct,
       round(avg(delivery_time_days)::DECIMAL(30, 11), 2)::DOUBLE AS avg_delivery,
       coalesce(any_value(lat), 0)::DOUBLE AS lat,
       coalesce(any_value(lng), 0)::DOUBLE AS lng
FROM reviewed_rows
LEFT JOIN (VALUES
    ('SP', -23.55, -46.63), ('RJ', -22.91, -43.17), ('MG', -19.92, -43.94), ('RS', -30.03, -51.23),
    ('PR', -25.43, -49.27), ('SC', -27.59, -48.55), ('BA', -12.97, -38.51), ('DF', -15.79, -47.88),
    ('ES', -20.32, -40.34), ('GO', -16.69, -49.25), ('PE', -8.05, -34.87), ('CE', -3.72, -38.53),
    ('PA', -1.46, -48.50), ('MT', -15.60, -56.10), ('MA', -2.53, -44.28), ('MS', -20.44, -54.65),
    ('PB', -7.12, -34.86), ('RN', -5.79, -35.21), ('AL', -9.67, -35.74), ('PI', -5.09, -42.80),
    ('SE', -10.91, -37.07), ('RO', -8.76, -63.90), ('TO', -10.18, -48.33), ('AM', -3.12, -60.02),
    ('AC', -9.97, -67.81), ('AP', 0.03, -51.07), ('RR', 2.82, -60.67)
) capitals(customer_state, lat, lng) USING (customer_state)
WHERE customer_state IS NOT NULL
GROUP BY 1
