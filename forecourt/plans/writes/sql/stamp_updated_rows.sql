WITH requests AS (SELECT DISTINCT * FROM write_requests WHERE verb = 'update'),
targets (table_name, row_id, client_id, requested_at) AS (
    SELECT table_name, media_id, NULL, requested_at FROM requests
    WHERE table_name = 'media' AND media_id IN (SELECT id FROM media)
    UNION ALL
    SELECT table_name, lookup_id, NULL, requested_at FROM requests
    WHERE table_name = 'lookups' AND lookup_id IN (SELECT id FROM lookups WHERE kind = 'media_types')
    UNION ALL
    SELECT table_name, car_id, client_id, requested_at FROM requests SEMI JOIN car_links USING (car_id, client_id)
    WHERE table_name = 'car_links'
)
SELECT table_name, row_id, client_id, count(*) AS update_count, max(requested_at) AS updated_at
FROM targets
GROUP BY ALL
