SELECT car_id, model, price
FROM car_profiles
QUALIFY price * count(price) OVER () > sum(price) OVER ()
ORDER BY price DESC
