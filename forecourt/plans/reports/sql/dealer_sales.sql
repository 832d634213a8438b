WITH totals AS (
    SELECT dealer_id, count(*) AS sold_cars, count(sale_price) AS n, sum(sale_price) AS revenue,
        CAST(sum(sale_price) * 100 AS HUGEINT) AS cents
    FROM (SELECT DISTINCT * FROM car_sales)
    GROUP BY ALL
)
SELECT dealer_id, dealer_name, sold_cars, CAST(revenue AS DECIMAL(22, 2)) AS total_revenue,
    CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS BIGINT) * 0.01 AS DECIMAL(12, 2)) AS average_sale_price
FROM totals JOIN dealers USING (dealer_id)
ORDER BY total_revenue DESC
