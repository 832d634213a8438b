WITH sales AS (
    SELECT CAST(year(timezone('UTC', sold_at)) AS INTEGER) AS sale_year, model, category, sale_price
    FROM (SELECT DISTINCT * FROM car_sales) LEFT JOIN car_profiles USING (car_id)
)
SELECT CAST(3 - grouping(sale_year) - grouping(model) - grouping(category) AS INTEGER) AS depth,
    sale_year, model, category, count(*) AS sales_count, CAST(sum(sale_price) AS DECIMAL(22, 2)) AS revenue
FROM sales
GROUP BY ROLLUP (sale_year, model, category)
HAVING count(*) > 0
