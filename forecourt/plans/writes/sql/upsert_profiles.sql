WITH requests AS (
    SELECT DISTINCT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE table_name = 'car_profiles' AND verb = 'insert'
),
typed AS (
    SELECT request_id, requested_at, car_id, body,
        left(body ->> 'model', 100) || rtrim(substr(body ->> 'model', 101), ' ') AS model,
        CASE WHEN regexp_full_match(trim(body ->> 'date_of_production', ' '), '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(trim(body ->> 'date_of_production', ' ') AS DATE) END AS date_of_production,
        body ->> 'category' AS category,
        left(body ->> 'color', 100) || rtrim(substr(body ->> 'color', 101), ' ') AS color,
        body ->> 'bodywork' AS bodywork,
        CASE WHEN regexp_full_match(trim(body ->> 'price', ' '), '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(trim(body ->> 'price', ' ') AS DECIMAL(12, 2)) END AS price,
        body ->> 'transmission' AS transmission,
        body ->> 'engine' AS engine,
        CASE WHEN regexp_full_match(trim(body ->> 'engine_volume', ' '), '-?[0-9]+')
            THEN TRY_CAST(trim(body ->> 'engine_volume', ' ') AS INTEGER) END AS engine_volume
    FROM requests
    WHERE body IS NOT NULL
),
valid AS (
    SELECT * FROM typed
    WHERE (
        price IS NULL
        OR ((body ->> 'date_of_production') IS NOT NULL AND date_of_production IS NULL)
        OR ((body ->> 'engine_volume') IS NOT NULL AND engine_volume IS NULL) OR price < 0
        OR engine_volume <= 0 OR length(model) > 100 OR length(color) > 100
        OR regexp_full_match(model, ' *') OR category NOT IN ('new', 'used')
        OR bodywork NOT IN ('coupe', 'wagon', 'sedan', 'suv', 'hatchback', 'convertible')
        OR transmission NOT IN ('automatic', 'manual', 'robot', 'DSG')
        OR engine NOT IN ('petrol', 'diesel', 'hybrid', 'electric')
    ) IS NOT TRUE
),
latest AS (
    SELECT * FROM valid
    WHERE car_id IN (SELECT id FROM cars)
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM car_profiles ANTI JOIN latest USING (car_id)
UNION ALL
SELECT u.* EXCLUDE (request_id, requested_at, body),
    IF(p.car_id IS NULL, requested_at, p.created_at), requested_at, IF(p.car_id IS NULL, 'inserted', 'updated')
FROM latest u LEFT JOIN car_profiles p ON p.car_id = u.car_id
