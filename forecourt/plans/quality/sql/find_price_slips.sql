WITH medians AS (
    SELECT model, CAST(year(date_of_production) AS INTEGER) AS build_year,
        quantile_disc(price, 0.5) AS typical_price
    FROM car_profiles
    WHERE price > 0
    GROUP BY model, build_year
    HAVING count(*) >= 5
),
prices (table_name, row_id, car_id, price) AS (
    SELECT 'car_profiles', car_id, car_id, price FROM car_profiles
    UNION SELECT 'car_sales', id, car_id, sale_price FROM car_sales
)
SELECT table_name, row_id, m.model, build_year, x.price, typical_price
FROM prices x
JOIN car_profiles p USING (car_id)
JOIN medians m ON m.model = p.model AND build_year = year(date_of_production)
WHERE x.price > 0 AND (x.price >= 5 * typical_price OR 5 * x.price <= typical_price)
