WITH stays AS (
    SELECT l.dealer_id,
        CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS listed,
        CASE WHEN min(sold_at) IS NOT NULL
            THEN greatest(listed, CAST(date_trunc('month', timezone('UTC', min(sold_at))) AS DATE))
        END AS sold
    FROM cars_dealers l JOIN car_profiles USING (car_id) LEFT JOIN car_sales USING (car_id)
    WHERE created_at IS NOT NULL AND l.dealer_id IN (SELECT dealer_id FROM dealers)
    GROUP BY l.dealer_id, car_id, created_at
),
months AS (SELECT DISTINCT dealer_id, unnest([listed, sold]) AS month FROM stays)
SELECT dealer_id, month,
    count(*) FILTER (listed = month) AS cars_listed,
    count(*) FILTER (sold = month) AS cars_sold,
    count(*) - cars_sold AS closing_stock,
    CAST((20000 * cars_sold + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(5, 4)) AS sell_through
FROM months JOIN stays USING (dealer_id)
WHERE listed <= month AND (sold IS NULL OR sold >= month)
GROUP BY dealer_id, month
