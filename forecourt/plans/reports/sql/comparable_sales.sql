WITH sold AS (
    SELECT model, category, date_of_production, sale_price
    FROM (SELECT DISTINCT * FROM car_sales) JOIN car_profiles USING (car_id)
    WHERE sale_price > 0
),
totals AS (
    SELECT p.car_id, p.model, p.price, count(s.sale_price) AS n, CAST(sum(s.sale_price) * 100 AS HUGEINT) AS cents
    FROM (SELECT * FROM car_profiles ANTI JOIN car_sales USING (car_id)) p
    LEFT JOIN sold s
        ON s.model = p.model AND s.category = p.category
        AND abs(s.date_of_production - p.date_of_production) <= 180
    GROUP BY ALL
)
SELECT car_id, model, price, n AS comparable_count,
    CAST(CAST(((2 * cents + n) // (2 * n)) AS BIGINT) * 0.01 AS DECIMAL(12, 2)) AS comparable_price,
    CAST(price - comparable_price AS DECIMAL(13, 2)) AS price_gap
FROM totals
