SELECT DISTINCT *, CAST(date_trunc('month', timezone('UTC', sold_at)) AS DATE) AS sale_month
FROM car_sales
