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
latest AS (
    SELECT * FROM changes
    WHERE price >= 0
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT car_id, coalesce(c.price, p.price) AS price, coalesce(requested_at, updated_at) AS updated_at
FROM car_profiles p LEFT JOIN latest c USING (car_id)
