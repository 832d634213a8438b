WITH requests AS (
    SELECT DISTINCT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE table_name = 'car_profiles' AND verb = 'update'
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
        (json_exists(body, 'price') AND price IS NULL)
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
    SELECT car_id, max(requested_at) AS updated_at,
        last([model] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'model')) AS model,
        last([date_of_production] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'date_of_production')) AS date_of_production,
        last([category] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'category')) AS category,
        last([color] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'color')) AS color,
        last([bodywork] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'bodywork')) AS bodywork,
        last([price] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'price')) AS price,
        last([transmission] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'transmission')) AS transmission,
        last([engine] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'engine')) AS engine,
        last([engine_volume] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'engine_volume')) AS engine_volume
    FROM valid
    GROUP BY car_id
)
SELECT car_id,
    IF(u.model IS NULL, t.model, u.model[1]) AS model,
    IF(u.date_of_production IS NULL, t.date_of_production, u.date_of_production[1]) AS date_of_production,
    IF(u.category IS NULL, t.category, u.category[1]) AS category,
    IF(u.color IS NULL, t.color, u.color[1]) AS color,
    IF(u.bodywork IS NULL, t.bodywork, u.bodywork[1]) AS bodywork,
    IF(u.price IS NULL, t.price, u.price[1]) AS price,
    IF(u.transmission IS NULL, t.transmission, u.transmission[1]) AS transmission,
    IF(u.engine IS NULL, t.engine, u.engine[1]) AS engine,
    IF(u.engine_volume IS NULL, t.engine_volume, u.engine_volume[1]) AS engine_volume,
    t.created_at, coalesce(u.updated_at, t.updated_at) AS updated_at
FROM car_profiles t LEFT JOIN latest u USING (car_id)
