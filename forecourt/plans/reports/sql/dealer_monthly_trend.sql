WITH sales AS (
    SELECT dealer_id, id, sale_price, date_trunc('month', timezone('UTC', sold_at)) AS first_day
    FROM (SELECT DISTINCT * FROM car_sales) SEMI JOIN dealers USING (dealer_id)
    WHERE sold_at IS NOT NULL
),
calendar AS (
    SELECT dealer_id, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM sales
    GROUP BY dealer_id
),
months AS (
    SELECT dealer_id, first_day, count(id) AS sales_count,
        CAST(coalesce(sum(sale_price), 0) AS DECIMAL(22, 2)) AS revenue
    FROM calendar LEFT JOIN sales USING (dealer_id, first_day)
    GROUP BY ALL
)
SELECT dealer_id, timezone('UTC', first_day) AS month, sales_count, revenue,
    CAST(revenue - lag(revenue) OVER timeline AS DECIMAL(22, 2)) AS revenue_change,
    CAST(sum(revenue) OVER (timeline ROWS 11 PRECEDING) AS DECIMAL(22, 2)) AS trailing_revenue,
    rank() OVER (PARTITION BY first_day ORDER BY revenue DESC) AS revenue_rank
FROM months
WINDOW timeline AS (PARTITION BY dealer_id ORDER BY first_day)
