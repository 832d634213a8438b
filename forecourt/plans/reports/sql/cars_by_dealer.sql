SELECT dealer_id, dealer_name, count(DISTINCT car_id) AS cars_count
FROM dealers JOIN cars_dealers USING (dealer_id)
GROUP BY ALL
ORDER BY cars_count DESC
