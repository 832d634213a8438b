WITH cells (table_name, column_name, row_id, value) AS (
    SELECT 'car_profiles', 'model', car_id, model FROM car_profiles
    UNION ALL SELECT 'dealers', 'dealer_name', dealer_id, dealer_name FROM dealers
    UNION ALL SELECT 'dealers', 'dealer_showroom_address', dealer_id, dealer_showroom_address FROM dealers
    UNION ALL SELECT 'client_records', 'firstname', id, firstname FROM client_records
    UNION ALL SELECT 'client_records', 'lastname', id, lastname FROM client_records
    UNION ALL SELECT 'lookups', 'name', id, name FROM lookups
    UNION ALL SELECT 'photo_albums', 'name', id, name FROM photo_albums
    UNION ALL SELECT 'media', 'storage_key', id, storage_key FROM media
)
SELECT DISTINCT table_name, column_name, row_id
FROM cells
WHERE regexp_full_match(value, ' *')
