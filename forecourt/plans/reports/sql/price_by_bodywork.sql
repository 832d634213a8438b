WITH totals AS (
    SELECT bodywork, count(*) AS cars_count, count(price) AS n, CAST(sum(price) * 100 AS HUGEINT) AS cents
    FROM car_profiles
    GROUP BY ALL
)
SELECT bodywork, cars_count,
    CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS BIGINT) * 0.01 AS DECIMAL(12, 2)) AS average_price
FROM totals
ORDER BY average_price DESC
