WITH requests AS (
    SELECT batch_id, lookup_id, lookup_id IN (SELECT id FROM lookups) AS found
    FROM write_requests
    WHERE table_name = 'lookups' AND verb = 'delete' AND lookup_id IS NOT NULL
),
refused AS (
    SELECT batch_id FROM requests
    WHERE found AND lookup_id IN (SELECT id FROM lookups WHERE kind = 'media_types' INTERSECT SELECT media_type_id FROM media)
),
deleted AS (SELECT DISTINCT lookup_id FROM requests ANTI JOIN refused USING (batch_id) WHERE found),
uses (kind, lookup_id, car_id) AS (
    SELECT 'services', service_id, car_id FROM car_links UNION SELECT 'features', feature_id, car_id FROM car_links
)
SELECT DISTINCT lookup_id, kind,
    CASE WHEN NOT found THEN 'not_found' WHEN lookup_id IN (FROM deleted) THEN 'deleted' ELSE 'refused' END AS status,
    (SELECT count(*) FROM uses u SEMI JOIN deleted USING (lookup_id)
        WHERE u.lookup_id = e.id AND u.kind = e.kind) AS links_removed
FROM requests LEFT JOIN lookups e ON id = lookup_id
