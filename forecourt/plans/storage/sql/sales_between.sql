SELECT DISTINCT id, car_id, client_id, dealer_id, sale_price, sold_at
FROM car_sales
WHERE sold_at >= TIMESTAMPTZ '2024-03-15 00:00:00+00' AND sold_at < TIMESTAMPTZ '2024-09-10 12:00:00+00'
