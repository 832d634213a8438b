WITH sales AS (
    SELECT *, count(*) OVER (PARTITION BY client_id, dealer_id) AS at_dealer
    FROM (SELECT DISTINCT * FROM car_sales)
    WHERE client_id IN (SELECT id FROM client_records)
),
buyers AS (
    SELECT client_id, count(*) AS purchases,
        CAST(coalesce(sum(sale_price), 0) AS DECIMAL(22, 2)) AS total_spent,
        min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
        first(dealer_id ORDER BY at_dealer DESC, dealer_id) FILTER (dealer_id IS NOT NULL) AS main_dealer_id
    FROM sales
    GROUP BY client_id
)
SELECT *, rank() OVER (ORDER BY total_spent DESC) AS spend_rank
FROM buyers
