-- Box plots of delivery time and delay per review score.
-- uses: reviewed_rows
WITH durations AS (
    UNPIVOT (SELECT review_score, delivery_time_days, delivery_delta_days FROM reviewed_rows
             WHERE delivery_time_days + delivery_delta_days IS NOT NULL)
    ON delivery_time_days, delivery_delta_days INTO NAME metric VALUE duration
),
boxes AS (
    SELECT review_score, metric, count(*) AS row_count, quantile_cont(duration, 0.25) AS q1,
           quantile_cont(duration, 0.5) AS median, quantile_cont(duration, 0.75) AS q3
    FROM durations
    GROUP BY ALL
)
SELECT review_score, metric, row_count, q1, median, q3,
       min(duration) FILTER (inside) AS whisker_low,
       max(duration) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, duration BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM durations JOIN boxes USING (review_score, metric))
GROUP BY ALL
