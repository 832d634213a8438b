WITH requests AS (
    SELECT DISTINCT request_id, requested_at, table_name,
        CASE table_name WHEN 'cars' THEN car_id WHEN 'client_records' THEN client_id END IS NOT NULL AS refused,
        CASE table_name
            WHEN 'cars' THEN (SELECT max(id) FROM cars)
            WHEN 'client_records' THEN (SELECT max(id) FROM client_records)
            ELSE (SELECT max(id) FROM car_sales)
        END AS last_id
    FROM write_requests
    WHERE verb = 'insert' AND table_name IN ('cars', 'client_records', 'car_sales')
)
SELECT request_id, table_name,
    CASE WHEN NOT refused THEN
        coalesce(last_id, 0) + row_number() OVER (PARTITION BY table_name, refused ORDER BY requested_at, request_id)
    END AS new_id
FROM requests
