WITH missing (table_name, column_name, row_id) AS (
    SELECT 'cars', 'id', id FROM cars WHERE id IS NULL
    UNION ALL SELECT 'cars', 'vin', id FROM cars WHERE vin IS NULL
    UNION ALL SELECT 'cars', 'pts', id FROM cars WHERE pts IS NULL
    UNION ALL SELECT 'car_profiles', 'car_id', car_id FROM car_profiles WHERE car_id IS NULL
    UNION ALL SELECT 'car_profiles', 'price', car_id FROM car_profiles WHERE price IS NULL
    UNION ALL SELECT 'car_profiles', 'created_at', car_id FROM car_profiles WHERE created_at IS NULL
    UNION ALL SELECT 'car_profiles', 'updated_at', car_id FROM car_profiles WHERE updated_at IS NULL
    UNION ALL SELECT 'dealers', 'dealer_id', dealer_id FROM dealers WHERE dealer_id IS NULL
    UNION ALL SELECT 'dealers', 'dealer_name', dealer_id FROM dealers WHERE dealer_name IS NULL
    UNION ALL SELECT 'dealers', 'dealer_showroom_address', dealer_id FROM dealers WHERE dealer_showroom_address IS NULL
    UNION ALL SELECT 'dealers', 'dealer_phone', dealer_id FROM dealers WHERE dealer_phone IS NULL
    UNION ALL SELECT 'dealers', 'dealer_email', dealer_id FROM dealers WHERE dealer_email IS NULL
    UNION ALL SELECT 'client_records', 'id', id FROM client_records WHERE id IS NULL
    UNION ALL SELECT 'client_records', 'firstname', id FROM client_records WHERE firstname IS NULL
    UNION ALL SELECT 'client_records', 'lastname', id FROM client_records WHERE lastname IS NULL
    UNION ALL SELECT 'client_records', 'phone', id FROM client_records WHERE phone IS NULL
    UNION ALL SELECT 'client_records', 'created_at', id FROM client_records WHERE created_at IS NULL
    UNION ALL SELECT 'client_records', 'updated_at', id FROM client_records WHERE updated_at IS NULL
    UNION ALL SELECT 'car_sales', 'id', id FROM car_sales WHERE id IS NULL
    UNION ALL SELECT 'car_sales', 'car_id', id FROM car_sales WHERE car_id IS NULL
    UNION ALL SELECT 'car_sales', 'client_id', id FROM car_sales WHERE client_id IS NULL
    UNION ALL SELECT 'car_sales', 'dealer_id', id FROM car_sales WHERE dealer_id IS NULL
    UNION ALL SELECT 'car_sales', 'sale_price', id FROM car_sales WHERE sale_price IS NULL
    UNION ALL SELECT 'car_sales', 'sold_at', id FROM car_sales WHERE sold_at IS NULL
    UNION ALL SELECT 'car_sales', 'recorded_at', id FROM car_sales WHERE recorded_at IS NULL
    UNION ALL SELECT 'lookups', 'name', id FROM lookups WHERE name IS NULL
    UNION ALL SELECT 'media', 'id', id FROM media WHERE id IS NULL
    UNION ALL SELECT 'media', 'media_type_id', id FROM media WHERE media_type_id IS NULL
    UNION ALL SELECT 'media', 'car_id', id FROM media WHERE car_id IS NULL
    UNION ALL SELECT 'media', 'storage_key', id FROM media WHERE storage_key IS NULL
    UNION ALL SELECT 'media', 'created_at', id FROM media WHERE created_at IS NULL
    UNION ALL SELECT 'media', 'updated_at', id FROM media WHERE updated_at IS NULL
    UNION ALL SELECT 'photo_albums', 'id', id FROM photo_albums WHERE id IS NULL
    UNION ALL SELECT 'photo_albums', 'name', id FROM photo_albums WHERE name IS NULL
    UNION ALL SELECT 'photo_albums', 'car_id', id FROM photo_albums WHERE car_id IS NULL
    UNION ALL SELECT 'lookups', 'created_at', id FROM lookups
        WHERE created_at IS NULL AND kind = 'media_types'
    UNION ALL SELECT 'lookups', 'updated_at', id FROM lookups
        WHERE updated_at IS NULL AND kind = 'media_types'
    UNION ALL SELECT 'car_links', 'created_at', car_id FROM car_links
        WHERE created_at IS NULL AND coalesce(service_id, client_id) IS NOT NULL
    UNION ALL SELECT 'car_links', 'updated_at', car_id FROM car_links
        WHERE updated_at IS NULL AND client_id IS NOT NULL
)
SELECT *, count(*) AS null_rows
FROM missing
GROUP BY ALL
