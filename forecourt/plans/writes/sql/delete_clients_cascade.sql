WITH requests AS (
    SELECT batch_id, client_id, client_id IN (SELECT id FROM client_records) AS found
    FROM write_requests
    WHERE table_name = 'client_records' AND verb = 'delete' AND client_id IS NOT NULL
),
refused AS (
    SELECT batch_id FROM requests
    WHERE found AND client_id IN (SELECT client_id FROM car_sales)
),
deleted AS (SELECT DISTINCT client_id FROM requests ANTI JOIN refused USING (batch_id) WHERE found)
SELECT DISTINCT client_id,
    CASE WHEN NOT found THEN 'not_found' WHEN client_id IN (FROM deleted) THEN 'deleted' ELSE 'refused' END AS status,
    (SELECT count(DISTINCT car_id) FROM car_links l SEMI JOIN deleted USING (client_id)
        WHERE l.client_id = r.client_id) AS links_removed
FROM requests r
