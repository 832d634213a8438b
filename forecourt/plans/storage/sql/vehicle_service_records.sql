SELECT car_id, vin, pts, service_id, created_at AS serviced_at
FROM (SELECT DISTINCT * FROM car_links) JOIN cars ON id = car_id
WHERE service_id IS NOT NULL
