WITH requests AS (
    SELECT DISTINCT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE table_name = 'car_profiles' AND verb = 'update'
),
changes AS (
    SELECT car_id, requested_at, request_id,
        CASE WHEN regexp_full_match(trim(body ->> 'price', ' '), '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(trim(body ->> 'price', ' ') AS DECIMAL(12, 2)) END AS price
    FROM requests SEMI JOIN car_profiles USING (car_id)
),
events AS (
    SELECT * FROM changes WHERE price >= 0
    UNION ALL
    SELECT car_id, NULL, NULL, price FROM car_profiles
),
versions AS (
    SELECT * FROM events
    QUALIFY request_id IS NULL
        OR price IS DISTINCT FROM lag(price) OVER (PARTITION BY car_id ORDER BY requested_at NULLS FIRST, request_id)
)
SELECT car_id, row_number() OVER timeline AS version, price,
    requested_at AS valid_from, lead(requested_at) OVER timeline AS valid_to
FROM versions
WINDOW timeline AS (PARTITION BY car_id ORDER BY requested_at NULLS FIRST, request_id)
