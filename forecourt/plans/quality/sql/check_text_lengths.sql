WITH cells (table_name, column_name, row_id, value, max_length) AS (
    SELECT 'cars', 'vin', id, vin, 17 FROM cars
    UNION ALL SELECT 'cars', 'pts', id, pts, 15 FROM cars
    UNION ALL SELECT 'car_profiles', 'model', car_id, model, 100 FROM car_profiles
    UNION ALL SELECT 'car_profiles', 'color', car_id, color, 100 FROM car_profiles
    UNION ALL SELECT 'dealers', 'dealer_name', dealer_id, dealer_name, 50 FROM dealers
    UNION ALL SELECT 'dealers', 'dealer_showroom_address', dealer_id, dealer_showroom_address, 100 FROM dealers
    UNION ALL SELECT 'dealers', 'dealer_phone', dealer_id, dealer_phone, 16 FROM dealers
    UNION ALL SELECT 'dealers', 'dealer_email', dealer_id, dealer_email, 100 FROM dealers
    UNION ALL SELECT 'client_records', 'firstname', id, firstname, 50 FROM client_records
    UNION ALL SELECT 'client_records', 'lastname', id, lastname, 50 FROM client_records
    UNION ALL SELECT 'client_records', 'email', id, email, 120 FROM client_records
    UNION ALL SELECT 'client_records', 'phone', id, phone, 16 FROM client_records
    UNION ALL SELECT 'lookups', 'name', id, name, 255 FROM lookups
    UNION ALL SELECT 'photo_albums', 'name', id, name, 255 FROM photo_albums
)
SELECT table_name, column_name, row_id, CAST(length(rtrim(value, ' ')) AS INTEGER) AS text_length, max_length
FROM cells
WHERE text_length > max_length
