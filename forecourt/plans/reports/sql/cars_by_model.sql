SELECT model, count(*) AS cars_count
FROM car_profiles
GROUP BY model
ORDER BY cars_count DESC
