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
        lag(price) OVER upwards AS previous_price,
        count(*) OVER upwards AS k,
        sum(cents) OVER upwards AS so_far,
        rank() OVER (whole ORDER BY price) - 1 AS cheaper,
        row_number() OVER (whole ORDER BY price DESC, car_id) AS price_row_number
    FROM priced
    WINDOW whole AS (PARTITION BY model), upwards AS (PARTITION BY model ORDER BY price, car_id)
)
SELECT car_id, vin, model, date_of_production, price,
    CAST(CAST(sign(total) * ((2 * abs(total) + n) // (2 * n)) AS BIGINT) * 0.01 AS DECIMAL(12, 2)) AS model_avg_price,
    CAST(CAST(sign(excess) * ((2 * abs(excess) + n) // (2 * n)) AS BIGINT) * 0.01 AS DECIMAL(13, 2)) AS price_deviation,
    previous_price,
    CAST(price - previous_price AS DECIMAL(13, 2)) AS price_diff,
    CAST(CAST(sign(so_far) * ((2 * abs(so_far) + k) // (2 * k)) AS BIGINT) * 0.01 AS DECIMAL(12, 2)) AS running_avg_price,
    price_row_number,
    CAST(CAST(((20000 * cheaper + others) // (2 * others)) AS BIGINT) * 0.0001 AS DECIMAL(5, 4)) AS price_percentile
FROM placed
ORDER BY model, price_row_number
