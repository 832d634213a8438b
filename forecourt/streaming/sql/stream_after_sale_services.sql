SELECT DISTINCT id AS sale_id, service_id, created_at AS serviced_at, car_id, dealer_id, sold_at
FROM car_sales JOIN car_links USING (car_id)
WHERE service_id IS NOT NULL AND created_at >= sold_at AND created_at < sold_at + INTERVAL 2160 HOURS
