SELECT any_value(name) AS service_name, count(DISTINCT car_id) AS service_count
FROM car_links JOIN lookups ON id = service_id AND kind = 'services'
GROUP BY id
ORDER BY service_count DESC
