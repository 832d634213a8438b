WITH requests AS (
    SELECT DISTINCT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE table_name = 'car_profiles' AND verb = 'insert'
),
typed AS (
    SELECT request_id, requested_at, car_id, body,
        body ->> 'model' AS model,
        CASE WHEN regexp_full_match(trim(body ->> 'date_of_production', ' '), '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(trim(body ->> 'date_of_production', ' ') AS DATE) END AS date_of_production,
        body ->> 'category' AS category,
        body ->> 'color' AS color,
        body ->> 'bodywork' AS bodywork,
        CASE WHEN regexp_full_match(trim(body ->> 'price', ' '), '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(trim(body ->> 'price', ' ') AS DECIMAL(12, 2)) END AS price,
        body ->> 'transmission' AS transmission,
        body ->> 'engine' AS engine,
        CASE WHEN regexp_full_match(trim(body ->> 'engine_volume', ' '), '-?[0-9]+')
            THEN TRY_CAST(trim(body ->> 'engine_volume', ' ') AS INTEGER) END AS engine_volume
    FROM requests
    WHERE body IS NOT NULL
)
SELECT * EXCLUDE (requested_at, body),
    IF(((body ->> 'date_of_production') IS NOT NULL AND date_of_production IS NULL), ['date_of_production'], [])
        || IF(((body ->> 'engine_volume') IS NOT NULL AND engine_volume IS NULL), ['engine_volume'], [])
        || IF(((body ->> 'price') IS NOT NULL AND price IS NULL), ['price'], []) AS bad_columns
FROM typed
