WITH events AS (
    SELECT car_id, dealer_id, 'stored' AS verb, NULL AS requested_at, NULL AS request_id FROM cars_dealers
    UNION ALL
    SELECT car_id, dealer_id, verb, requested_at, request_id
    FROM write_requests
    WHERE table_name = 'cars_dealers' AND (
        verb = 'delete'
        OR (verb = 'insert' AND car_id IN (SELECT id FROM cars) AND dealer_id IN (SELECT dealer_id FROM dealers))
    )
),
present AS (
    SELECT car_id, dealer_id, NOT bool_or(verb = 'stored') AS is_new
    FROM events
    GROUP BY car_id, dealer_id
    HAVING last(verb ORDER BY requested_at NULLS FIRST, request_id) <> 'delete'
)
SELECT * FROM present
