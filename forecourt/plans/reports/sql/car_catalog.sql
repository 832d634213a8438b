SELECT c.id AS car_id, vin, model, price,
    EXISTS (FROM car_sales s WHERE s.car_id = c.id) AS is_sold,
    coalesce((
        SELECT list_sort(list(DISTINCT dealer_id))
        FROM cars_dealers d SEMI JOIN dealers USING (dealer_id)
        WHERE d.car_id = c.id
    ), []) AS dealer_ids,
    coalesce((
        SELECT list(name ORDER BY f.id)
        FROM lookups f JOIN (SELECT DISTINCT car_id, feature_id FROM car_links) l ON l.feature_id = f.id
        WHERE l.car_id = c.id AND kind = 'features' AND name IS NOT NULL
    ), []) AS feature_names,
    (SELECT count(DISTINCT m.id) FROM media m WHERE m.car_id = c.id) AS media_count,
    (
        SELECT first(storage_key ORDER BY m.created_at NULLS LAST, m.id)
        FROM media m JOIN lookups t ON t.id = media_type_id AND kind = 'media_types' AND name = 'photo'
        WHERE m.car_id = c.id
    ) AS cover_key
FROM cars c LEFT JOIN car_profiles p ON p.car_id = c.id
