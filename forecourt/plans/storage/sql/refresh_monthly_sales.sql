SELECT timezone('UTC', date_trunc('month', timezone('UTC', sold_at))) AS month,
    count(*) AS sales_count,
    CAST(sum(sale_price) AS DECIMAL(22, 2)) AS revenue,
    count(*) FILTER (recorded_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00') AS added_sales,
    CASE added_sales WHEN 0 THEN 'kept' WHEN sales_count THEN 'inserted' ELSE 'updated' END AS outcome
FROM (SELECT DISTINCT * FROM car_sales)
GROUP BY month
