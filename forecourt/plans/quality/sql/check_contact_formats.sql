SELECT 'dealers' AS table_name, 'dealer_phone' AS column_name, dealer_id AS row_id, dealer_phone AS bad_value
FROM dealers
WHERE NOT regexp_full_match(
    left(dealer_phone, 16) || rtrim(substr(dealer_phone, 17), ' '), '\+[1-9][0-9]{7,14}'
)
UNION ALL
SELECT 'dealers' AS table_name, 'dealer_email' AS column_name, dealer_id AS row_id, dealer_email AS bad_value
FROM dealers
WHERE NOT regexp_full_match(
    left(dealer_email, 100) || rtrim(substr(dealer_email, 101), ' '), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'
)
UNION ALL
SELECT 'client_records' AS table_name, 'phone' AS column_name, id AS row_id, phone AS bad_value
FROM client_records
WHERE NOT regexp_full_match(
    left(phone, 16) || rtrim(substr(phone, 17), ' '), '\+[1-9][0-9]{7,14}'
)
