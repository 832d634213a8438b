WITH unsold AS (
    SELECT car_id, price, DATE '2026-01-01' - CAST(timezone('UTC', created_at) AS DATE) AS age
    FROM car_profiles ANTI JOIN car_sales USING (car_id)
)
SELECT dealer_id, dealer_name,
    CASE
        WHEN age IS NULL THEN 'unknown'
        WHEN age >= 366 THEN '366+'
        WHEN age >= 91 THEN '91-365'
        WHEN age >= 31 THEN '31-90'
        ELSE '0-30'
    END AS age_band,
    count(*) AS cars_count,
    CAST(sum(price) AS DECIMAL(22, 2)) AS stock_value
FROM (SELECT DISTINCT * FROM cars_dealers) JOIN unsold USING (car_id) JOIN dealers USING (dealer_id)
GROUP BY ALL
