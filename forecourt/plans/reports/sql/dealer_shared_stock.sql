WITH links AS (
    SELECT car_id, dealer_id, count(*) OVER (PARTITION BY dealer_id) AS stock
    FROM (SELECT DISTINCT * FROM cars_dealers) SEMI JOIN dealers USING (dealer_id)
)
SELECT a.dealer_id AS dealer_a, b.dealer_id AS dealer_b, count(*) AS shared_cars,
    count(*) / (a.stock + b.stock - count(*)) AS overlap
FROM links a JOIN links b ON a.car_id = b.car_id AND a.dealer_id < b.dealer_id
GROUP BY a.dealer_id, b.dealer_id, a.stock, b.stock
