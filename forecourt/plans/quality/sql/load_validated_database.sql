WITH judged_cars AS (
    SELECT *, coalesce(flaw, CASE WHEN id > min(id) OVER (PARTITION BY flaw, left(vin, 17) || rtrim(substr(vin, 18), ' '))
        OR id > min(id) OVER (PARTITION BY flaw, left(pts, 15) || rtrim(substr(pts, 16), ' ')) THEN 'duplicate' ELSE 'loaded' END) AS fate
    FROM (
        SELECT *, CASE
            WHEN id IS NULL OR vin IS NULL OR pts IS NULL OR length(rtrim(vin, ' ')) > 17
                OR length(rtrim(pts, ' ')) > 15
                OR NOT regexp_full_match(left(vin, 17) || rtrim(substr(vin, 18), ' '), '[A-HJ-NPR-Z0-9]{17}')
                OR NOT regexp_full_match(left(pts, 15) || rtrim(substr(pts, 16), ' '), '[0-9]{15}') THEN 'bad_value'
        END AS flaw
        FROM (SELECT DISTINCT * FROM cars) t
    )
),
loaded_cars AS (SELECT * FROM judged_cars WHERE fate = 'loaded'),
judged_dealers AS (
    SELECT *, coalesce(flaw, CASE WHEN dealer_id > min(dealer_id) OVER (PARTITION BY flaw, left(dealer_name, 50) || rtrim(substr(dealer_name, 51), ' ')) THEN 'duplicate' ELSE 'loaded' END) AS fate
    FROM (
        SELECT *, CASE
            WHEN dealer_id IS NULL OR dealer_name IS NULL OR dealer_showroom_address IS NULL
                OR dealer_phone IS NULL OR dealer_email IS NULL
                OR length(rtrim(dealer_name, ' ')) > 50
                OR length(rtrim(dealer_showroom_address, ' ')) > 100
                OR length(rtrim(dealer_phone, ' ')) > 16 OR length(rtrim(dealer_email, ' ')) > 100
                OR NOT regexp_full_match(left(dealer_phone, 16) || rtrim(substr(dealer_phone, 17), ' '), '\+[1-9][0-9]{7,14}')
                OR NOT regexp_full_match(left(dealer_email, 100) || rtrim(substr(dealer_email, 101), ' '), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
                OR regexp_full_match(dealer_name, ' *')
                OR regexp_full_match(dealer_showroom_address, ' *') THEN 'bad_value'
        END AS flaw
        FROM (SELECT DISTINCT * FROM dealers) t
    )
),
loaded_dealers AS (SELECT * FROM judged_dealers WHERE fate = 'loaded'),
judged_client_records AS (
    SELECT *, coalesce(flaw, 'loaded') AS fate
    FROM (
        SELECT *, CASE
            WHEN id IS NULL OR firstname IS NULL OR lastname IS NULL OR phone IS NULL
                OR created_at IS NULL OR updated_at IS NULL OR length(rtrim(firstname, ' ')) > 50
                OR length(rtrim(lastname, ' ')) > 50 OR length(rtrim(email, ' ')) > 120
                OR length(rtrim(phone, ' ')) > 16
                OR NOT regexp_full_match(left(phone, 16) || rtrim(substr(phone, 17), ' '), '\+[1-9][0-9]{7,14}')
                OR regexp_full_match(firstname, ' *') OR regexp_full_match(lastname, ' *') THEN 'bad_value'
        END AS flaw
        FROM (SELECT DISTINCT * FROM client_records) t
    )
),
loaded_client_records AS (SELECT * FROM judged_client_records WHERE fate = 'loaded'),
judged_lookups AS (
    SELECT *, coalesce(flaw, CASE WHEN id > min(id) OVER (PARTITION BY flaw, kind, left(name, 255) || rtrim(substr(name, 256), ' ')) THEN 'duplicate' ELSE 'loaded' END) AS fate
    FROM (
        SELECT *, CASE
            WHEN name IS NULL OR (created_at IS NULL AND kind = 'media_types')
                OR (updated_at IS NULL AND kind = 'media_types') OR length(rtrim(name, ' ')) > 255
                OR regexp_full_match(name, ' *') THEN 'bad_value'
        END AS flaw
        FROM (SELECT DISTINCT * FROM lookups) t
    )
),
loaded_lookups AS (SELECT * FROM judged_lookups WHERE fate = 'loaded'),
judged_car_profiles AS (
    SELECT *, coalesce(flaw, 'loaded') AS fate
    FROM (
        SELECT *, CASE
            WHEN car_id IS NULL OR price IS NULL OR created_at IS NULL OR updated_at IS NULL
                OR length(rtrim(model, ' ')) > 100 OR length(rtrim(color, ' ')) > 100
                OR category NOT IN ('new', 'used')
                OR bodywork NOT IN ('coupe', 'wagon', 'sedan', 'suv', 'hatchback', 'convertible')
                OR transmission NOT IN ('automatic', 'manual', 'robot', 'DSG')
                OR engine NOT IN ('petrol', 'diesel', 'hybrid', 'electric')
                OR regexp_full_match(model, ' *') OR price < 0 OR engine_volume <= 0 THEN 'bad_value'
            WHEN (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM loaded_cars)) THEN 'bad_reference'
        END AS flaw
        FROM (SELECT DISTINCT * FROM car_profiles) t
    )
),
judged_cars_dealers AS (
    SELECT *, coalesce(flaw, 'loaded') AS fate
    FROM (
        SELECT *, CASE
            WHEN (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM loaded_cars))
                OR (dealer_id IS NOT NULL AND dealer_id NOT IN (SELECT dealer_id FROM loaded_dealers)) THEN 'bad_reference'
        END AS flaw
        FROM (SELECT DISTINCT * FROM cars_dealers) t
    )
),
judged_car_sales AS (
    SELECT *, coalesce(flaw, CASE WHEN id > min(id) OVER (PARTITION BY flaw, car_id) THEN 'duplicate' ELSE 'loaded' END) AS fate
    FROM (
        SELECT *, CASE
            WHEN id IS NULL OR car_id IS NULL OR client_id IS NULL OR dealer_id IS NULL
                OR sale_price IS NULL OR sold_at IS NULL OR recorded_at IS NULL OR sale_price < 0 THEN 'bad_value'
            WHEN (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM loaded_cars))
                OR (dealer_id IS NOT NULL AND dealer_id NOT IN (SELECT dealer_id FROM loaded_dealers))
                OR (client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM loaded_client_records)) THEN 'bad_reference'
        END AS flaw
        FROM (SELECT DISTINCT * FROM car_sales) t
    )
),
judged_car_links AS (
    SELECT *, coalesce(flaw, CASE WHEN rank() OVER (
        PARTITION BY flaw, car_id, service_id, feature_id, client_id ORDER BY created_at NULLS LAST, updated_at NULLS LAST
    ) > 1 THEN 'duplicate' ELSE 'loaded' END) AS fate
    FROM (
        SELECT *, CASE
            WHEN (created_at IS NULL AND coalesce(service_id, client_id) IS NOT NULL)
                OR (updated_at IS NULL AND client_id IS NOT NULL) THEN 'bad_value'
            WHEN (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM loaded_cars))
                OR (client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM loaded_client_records))
                OR (service_id IS NOT NULL AND service_id NOT IN (SELECT id FROM loaded_lookups WHERE kind = 'services'))
                OR (feature_id IS NOT NULL AND feature_id NOT IN (SELECT id FROM loaded_lookups WHERE kind = 'features')) THEN 'bad_reference'
        END AS flaw
        FROM (SELECT DISTINCT * FROM car_links) t
    )
),
judged_media AS (
    SELECT *, coalesce(flaw, 'loaded') AS fate
    FROM (
        SELECT *, CASE
            WHEN id IS NULL OR media_type_id IS NULL OR car_id IS NULL OR storage_key IS NULL
                OR created_at IS NULL OR updated_at IS NULL OR regexp_full_match(storage_key, ' *') THEN 'bad_value'
            WHEN (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM loaded_cars))
                OR (media_type_id IS NOT NULL AND media_type_id NOT IN (SELECT id FROM loaded_lookups WHERE kind = 'media_types')) THEN 'bad_reference'
        END AS flaw
        FROM (SELECT DISTINCT * FROM media) t
    )
),
loaded_media AS (SELECT * FROM judged_media WHERE fate = 'loaded'),
judged_photo_albums AS (
    SELECT *, coalesce(flaw, 'loaded') AS fate
    FROM (
        SELECT *, CASE
            WHEN id IS NULL OR name IS NULL OR car_id IS NULL OR length(rtrim(name, ' ')) > 255
                OR regexp_full_match(name, ' *') THEN 'bad_value'
            WHEN (car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM loaded_cars)) THEN 'bad_reference'
        END AS flaw
        FROM (SELECT DISTINCT * FROM photo_albums) t
    )
),
loaded_photo_albums AS (SELECT * FROM judged_photo_albums WHERE fate = 'loaded'),
judged_album_media AS (
    SELECT *, coalesce(flaw, 'loaded') AS fate
    FROM (
        SELECT *, CASE
            WHEN NOT EXISTS (FROM loaded_photo_albums p WHERE p.id = t.album_id AND p.car_id = t.car_id)
                OR NOT EXISTS (FROM loaded_media p WHERE p.id = t.media_id AND p.car_id = t.car_id) THEN 'bad_reference'
        END AS flaw
        FROM (SELECT DISTINCT * FROM album_media) t
    )
),
fates (table_name, counts) AS (
    SELECT 'cars', histogram(fate) FROM judged_cars
    UNION ALL SELECT 'dealers', histogram(fate) FROM judged_dealers
    UNION ALL SELECT 'client_records', histogram(fate) FROM judged_client_records
    UNION ALL SELECT 'lookups', histogram(fate) FROM judged_lookups
    UNION ALL SELECT 'car_profiles', histogram(fate) FROM judged_car_profiles
    UNION ALL SELECT 'cars_dealers', histogram(fate) FROM judged_cars_dealers
    UNION ALL SELECT 'car_sales', histogram(fate) FROM judged_car_sales
    UNION ALL SELECT 'car_links', histogram(fate) FROM judged_car_links
    UNION ALL SELECT 'media', histogram(fate) FROM judged_media
    UNION ALL SELECT 'photo_albums', histogram(fate) FROM judged_photo_albums
    UNION ALL SELECT 'album_media', histogram(fate) FROM judged_album_media
)
SELECT table_name,
    CAST(coalesce(counts['loaded'], 0) AS BIGINT) AS loaded,
    CAST(coalesce(counts['bad_value'], 0) AS BIGINT) AS bad_value,
    CAST(coalesce(counts['bad_reference'], 0) AS BIGINT) AS bad_reference,
    CAST(coalesce(counts['duplicate'], 0) AS BIGINT) AS duplicate
FROM fates
