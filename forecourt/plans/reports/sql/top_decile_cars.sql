WITH priced AS (
    SELECT car_id, vin, model, date_of_production, price, CAST(price * 100 AS HUGEINT) AS cents
    FROM car_profiles JOIN cars ON id = car_id
    WHERE model IS NOT NULL AND price IS NOT NULL
),
placed AS (
    SELECT *,
        count(*) OVER whole AS n,
        greatest(count(*) OVER whole - 1, 1) AS others,
        sum(cents) OVER whole AS total,
        cents * count(*) OVER whole - sum(cents) OVER whole AS excess,
        rank() OVER (whole ORDER BY price) - 1 AS cheaper
    FROM priced
    WINDOW whole AS (PARTITION BY model)
)
SELECT car_id, vin, model, price,
    CAST(CAST(sign(total) * ((2 * abs(total) + n) // (2 * n)) AS BIGINT) * 0.01 AS DECIMAL(12, 2)) AS model_avg_price,
    CAST(CAST(((20000 * cheaper + others) // (2 * others)) AS BIGINT) * 0.0001 AS DECIMAL(5, 4)) AS price_percentile,
    CAST(
        CAST(sign(total) * ((20000 * excess + abs(total)) // nullif(2 * abs(total), 0)) AS BIGINT) * 0.01
        AS DECIMAL(20, 2)
    ) AS above_average_percent
FROM placed
WHERE excess > 0 AND 10 * cheaper >= 9 * others
ORDER BY model, price DESC, car_id
