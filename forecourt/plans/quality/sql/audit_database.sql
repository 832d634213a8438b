WITH broken (table_name, rule) AS (
    SELECT 'cars', unnest([
        CASE WHEN id IS NULL OR vin IS NULL OR pts IS NULL THEN 'required' END,
        CASE WHEN length(rtrim(vin, ' ')) > 17 OR length(rtrim(pts, ' ')) > 15 THEN 'max' END,
        CASE WHEN NOT regexp_full_match(left(vin, 17) || rtrim(substr(vin, 18), ' '), '[A-HJ-NPR-Z0-9]{17}')
            OR NOT regexp_full_match(left(pts, 15) || rtrim(substr(pts, 16), ' '), '[0-9]{15}') THEN 'format' END,
        CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'key' END,
        CASE WHEN (vin IS NOT NULL AND count(DISTINCT id) OVER (PARTITION BY left(vin, 17) || rtrim(substr(vin, 18), ' ')) > 1)
            OR (pts IS NOT NULL AND count(DISTINCT id) OVER (PARTITION BY left(pts, 15) || rtrim(substr(pts, 16), ' ')) > 1) THEN 'unique' END
    ]) FROM cars t
    UNION ALL
    SELECT 'dealers', unnest([
        CASE WHEN dealer_id IS NULL OR dealer_name IS NULL OR dealer_showroom_address IS NULL
            OR dealer_phone IS NULL OR dealer_email IS NULL THEN 'required' END,
        CASE WHEN length(rtrim(dealer_name, ' ')) > 50
            OR length(rtrim(dealer_showroom_address, ' ')) > 100
            OR length(rtrim(dealer_phone, ' ')) > 16 OR length(rtrim(dealer_email, ' ')) > 100 THEN 'max' END,
        CASE WHEN NOT regexp_full_match(left(dealer_phone, 16) || rtrim(substr(dealer_phone, 17), ' '), '\+[1-9][0-9]{7,14}')
            OR NOT regexp_full_match(left(dealer_email, 100) || rtrim(substr(dealer_email, 101), ' '), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'format' END,
        CASE WHEN regexp_full_match(dealer_name, ' *')
            OR regexp_full_match(dealer_showroom_address, ' *') THEN 'non_blank' END,
        CASE WHEN count(*) OVER (PARTITION BY dealer_id) > 1 THEN 'key' END,
        CASE WHEN (dealer_name IS NOT NULL AND count(DISTINCT dealer_id) OVER (PARTITION BY left(dealer_name, 50) || rtrim(substr(dealer_name, 51), ' ')) > 1) THEN 'unique' END
    ]) FROM dealers t
    UNION ALL
    SELECT 'client_records', unnest([
        CASE WHEN id IS NULL OR firstname IS NULL OR lastname IS NULL OR phone IS NULL
            OR created_at IS NULL OR updated_at IS NULL THEN 'required' END,
        CASE WHEN length(rtrim(firstname, ' ')) > 50 OR length(rtrim(lastname, ' ')) > 50
            OR length(rtrim(email, ' ')) > 120 OR length(rtrim(phone, ' ')) > 16 THEN 'max' END,
        CASE WHEN NOT regexp_full_match(left(phone, 16) || rtrim(substr(phone, 17), ' '), '\+[1-9][0-9]{7,14}') THEN 'format' END,
        CASE WHEN regexp_full_match(firstname, ' *') OR regexp_full_match(lastname, ' *') THEN 'non_blank' END,
        CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'key' END
    ]) FROM client_records t
    UNION ALL
    SELECT 'lookups', unnest([
        CASE WHEN name IS NULL OR (created_at IS NULL AND kind = 'media_types')
            OR (updated_at IS NULL AND kind = 'media_types') THEN 'required' END,
        CASE WHEN length(rtrim(name, ' ')) > 255 THEN 'max' END,
        CASE WHEN regexp_full_match(name, ' *') THEN 'non_blank' END,
        CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'key' END,
        CASE WHEN (name IS NOT NULL AND count(DISTINCT id) OVER (PARTITION BY kind, left(name, 255) || rtrim(substr(name, 256), ' ')) > 1) THEN 'unique' END
    ]) FROM lookups t
    UNION ALL
    SELECT 'car_profiles', unnest([
        CASE WHEN car_id IS NULL OR price IS NULL OR created_at IS NULL OR updated_at IS NULL THEN 'required' END,
        CASE WHEN length(rtrim(model, ' ')) > 100 OR length(rtrim(color, ' ')) > 100 THEN 'max' END,
        CASE WHEN category NOT IN ('new', 'used')
            OR bodywork NOT IN ('coupe', 'wagon', 'sedan', 'suv', 'hatchback', 'convertible')
            OR transmission NOT IN ('automatic', 'manual', 'robot', 'DSG')
            OR engine NOT IN ('petrol', 'diesel', 'hybrid', 'electric') THEN 'label' END,
        CASE WHEN regexp_full_match(model, ' *') THEN 'non_blank' END,
        CASE WHEN price < 0 OR engine_volume <= 0 THEN 'sign' END,
        CASE WHEN count(*) OVER (PARTITION BY car_id) > 1 THEN 'key' END,
        CASE WHEN (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM cars)) THEN 'reference' END
    ]) FROM car_profiles t
    UNION ALL
    SELECT 'cars_dealers', unnest([
        CASE WHEN count(*) OVER (PARTITION BY car_id, dealer_id) > 1 THEN 'key' END,
        CASE WHEN (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM cars))
            OR (dealer_id IS NOT NULL AND dealer_id NOT IN (SELECT dealer_id FROM dealers)) THEN 'reference' END
    ]) FROM cars_dealers t
    UNION ALL
    SELECT 'car_sales', unnest([
        CASE WHEN id IS NULL OR car_id IS NULL OR client_id IS NULL OR dealer_id IS NULL
            OR sale_price IS NULL OR sold_at IS NULL OR recorded_at IS NULL THEN 'required' END,
        CASE WHEN sale_price < 0 THEN 'sign' END,
        CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'key' END,
        CASE WHEN (car_id IS NOT NULL AND count(DISTINCT id) OVER (PARTITION BY car_id) > 1) THEN 'unique' END,
        CASE WHEN (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM cars))
            OR (dealer_id IS NOT NULL AND dealer_id NOT IN (SELECT dealer_id FROM dealers))
            OR (client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM client_records)) THEN 'reference' END
    ]) FROM car_sales t
    UNION ALL
    SELECT 'car_links', unnest([
        CASE WHEN (created_at IS NULL AND coalesce(service_id, client_id) IS NOT NULL)
            OR (updated_at IS NULL AND client_id IS NOT NULL) THEN 'required' END,
        CASE WHEN count(*) OVER (PARTITION BY car_id, service_id, feature_id, client_id) > 1 THEN 'key' END,
        CASE WHEN (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM cars))
            OR (client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM client_records))
            OR (service_id IS NOT NULL AND service_id NOT IN (SELECT id FROM lookups WHERE kind = 'services'))
            OR (feature_id IS NOT NULL AND feature_id NOT IN (SELECT id FROM lookups WHERE kind = 'features')) THEN 'reference' END
    ]) FROM car_links t
    UNION ALL
    SELECT 'media', unnest([
        CASE WHEN id IS NULL OR media_type_id IS NULL OR car_id IS NULL OR storage_key IS NULL
            OR created_at IS NULL OR updated_at IS NULL THEN 'required' END,
        CASE WHEN regexp_full_match(storage_key, ' *') THEN 'non_blank' END,
        CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'key' END,
        CASE WHEN (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM cars))
            OR (media_type_id IS NOT NULL AND media_type_id NOT IN (SELECT id FROM lookups WHERE kind = 'media_types')) THEN 'reference' END
    ]) FROM media t
    UNION ALL
    SELECT 'photo_albums', unnest([
        CASE WHEN id IS NULL OR name IS NULL OR car_id IS NULL THEN 'required' END,
        CASE WHEN length(rtrim(name, ' ')) > 255 THEN 'max' END,
        CASE WHEN regexp_full_match(name, ' *') THEN 'non_blank' END,
        CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'key' END,
        CASE WHEN (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM cars)) THEN 'reference' END
    ]) FROM photo_albums t
    UNION ALL
    SELECT 'album_media', unnest([
        CASE WHEN count(*) OVER (PARTITION BY album_id, media_id) > 1 THEN 'key' END,
        CASE WHEN NOT EXISTS (FROM photo_albums p WHERE p.id = t.album_id AND p.car_id = t.car_id)
            OR NOT EXISTS (FROM media p WHERE p.id = t.media_id AND p.car_id = t.car_id) THEN 'reference' END
    ]) FROM album_media t
)
SELECT *, count(*) AS violations
FROM broken
WHERE rule IS NOT NULL
GROUP BY ALL
