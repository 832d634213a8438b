SELECT *
FROM (
    SELECT id AS sale_id, car_id, dealer_id, client_id,
        EXISTS (FROM cars_dealers d WHERE d.car_id = s.car_id AND d.dealer_id = s.dealer_id) AS dealer_linked,
        EXISTS (FROM car_links l WHERE l.car_id = s.car_id AND l.client_id = s.client_id) AS client_linked
    FROM (SELECT DISTINCT * FROM car_sales) s
)
WHERE NOT dealer_linked OR NOT client_linked
