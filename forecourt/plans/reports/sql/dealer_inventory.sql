WITH totals AS (
    SELECT dealer_id, count(*) AS cars_count, count(price) AS n, CAST(sum(price) * 100 AS HUGEINT) AS cents,
        min(price) AS minimum_price, max(price) AS maximum_price
    FROM (SELECT DISTINCT * FROM cars_dealers) JOIN car_profiles USING (car_id)
    GROUP BY ALL
)
SELECT dealer_id, dealer_name, cars_count,
    CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS BIGINT) * 0.01 AS DECIMAL(12, 2)) AS average_price,
    minimum_price, maximum_price
FROM totals JOIN dealers USING (dealer_id)
ORDER BY cars_count DESC
