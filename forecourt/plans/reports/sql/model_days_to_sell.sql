WITH listed AS (
    SELECT car_id, model, count(id) > 0 AS sold,
        CAST(timezone('UTC', min(sold_at)) AS DATE) - CAST(timezone('UTC', created_at) AS DATE) AS days
    FROM car_profiles LEFT JOIN car_sales USING (car_id)
    GROUP BY car_id, model, created_at
),
models AS (
    SELECT model, count(*) AS listed_cars, count(*) FILTER (sold) AS sold_cars,
        count(*) FILTER (days >= 0) AS timed_cars,
        list(CAST(days AS INTEGER) ORDER BY days) FILTER (days >= 0) AS sorted_days
    FROM listed
    GROUP BY model
)
SELECT model, listed_cars, sold_cars, timed_cars,
    sorted_days[(timed_cars + 1) // 2] AS median_days,
    sorted_days[(9 * timed_cars + 9) // 10] AS p90_days
FROM models
