SELECT dealer_id, dealer_name,
    CAST(sum(sale_price) AS DECIMAL(22, 2)) AS total_revenue,
    rank() OVER (ORDER BY sum(sale_price) DESC) AS revenue_rank
FROM (SELECT DISTINCT * FROM car_sales) JOIN dealers USING (dealer_id)
GROUP BY dealer_id, dealer_name
HAVING sum(sale_price) > 0
ORDER BY revenue_rank
