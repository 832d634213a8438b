WITH totals AS (
    SELECT dealer_id,
        count(*) FILTER (sale_price < price) AS below_list,
        count(*) FILTER (sale_price = price) AS at_list,
        count(*) FILTER (sale_price > price) AS above_list,
        CAST(sum(price) - sum(sale_price) AS DECIMAL(22, 2)) AS total_discount,
        CAST((sum(price) - sum(sale_price)) * 1000000 AS HUGEINT) AS scaled,
        CAST(sum(price) * 100 AS HUGEINT) AS listed
    FROM (SELECT DISTINCT * FROM car_sales) JOIN car_profiles USING (car_id)
    WHERE sale_price >= 0 AND price > 0
    GROUP BY ALL
)
SELECT dealer_id, dealer_name, below_list, at_list, above_list, total_discount,
    CAST(CAST(sign(scaled) * ((2 * abs(scaled) + listed) // (2 * listed)) AS BIGINT) * 0.01 AS DECIMAL(20, 2))
        AS discount_percent
FROM totals JOIN dealers USING (dealer_id)
