SELECT timezone('UTC', date_trunc('month', timezone('UTC', sold_at))) AS month,
    count(*) AS sales_count,
    CAST(sum(sale_price) AS DECIMAL(22, 2)) AS revenue
FROM (SELECT DISTINCT * FROM car_sales)
GROUP BY ALL
ORDER BY month NULLS LAST
