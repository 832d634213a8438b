WITH requests AS (
    SELECT DISTINCT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE table_name IN ('car_profiles', 'client_records', 'car_sales') AND verb = 'insert'
),
cells AS (
    SELECT *, unnest(IF(table_name = 'car_sales', ['sold_at'], ['created_at', 'updated_at'])) AS column_name
    FROM requests
),
typed AS (
    SELECT *, NOT json_exists(body, column_name) AS omitted,
        CASE WHEN regexp_full_match(trim(body ->> column_name, ' '), '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(trim(body ->> column_name, ' ') AS TIMESTAMPTZ) END AS instant
    FROM cells
)
SELECT request_id, table_name, column_name,
    CASE WHEN omitted THEN 'default' WHEN instant IS NOT NULL THEN 'supplied' ELSE 'rejected' END AS origin,
    IF(omitted, requested_at, instant) AS stored_value
FROM typed
