WITH requests AS (
    SELECT table_name, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
),
sought AS (
    SELECT DISTINCT key_column, body ->> key_column AS key_value
    FROM requests
    JOIN (VALUES ('cars', 'vin'), ('cars', 'pts'), ('client_records', 'email'), ('client_records', 'phone'))
        AS identifiers (table_name, key_column) USING (table_name)
),
held (key_column, key_value, row_id) AS (
    SELECT 'vin', vin, id FROM cars
    UNION ALL SELECT 'pts', rtrim(pts, ' '), id FROM cars
    UNION ALL SELECT 'email', email, id FROM client_records
    UNION ALL SELECT 'phone', phone, id FROM client_records
)
SELECT s.key_column, s.key_value, row_id
FROM sought s
LEFT JOIN held h
    ON h.key_column = s.key_column AND h.key_value = IF(s.key_column = 'pts', rtrim(s.key_value, ' '), s.key_value)
WHERE s.key_value IS NOT NULL
