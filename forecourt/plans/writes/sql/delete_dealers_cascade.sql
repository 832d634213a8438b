WITH requests AS (
    SELECT batch_id, dealer_id, dealer_id IN (SELECT dealer_id FROM dealers) AS found
    FROM write_requests
    WHERE table_name = 'dealers' AND verb = 'delete' AND dealer_id IS NOT NULL
),
refused AS (
    SELECT batch_id FROM requests
    WHERE found AND dealer_id IN (SELECT dealer_id FROM car_sales)
),
deleted AS (SELECT DISTINCT dealer_id FROM requests ANTI JOIN refused USING (batch_id) WHERE found),
removed AS (SELECT DISTINCT * FROM cars_dealers SEMI JOIN deleted USING (dealer_id)),
offered AS (SELECT car_id FROM cars_dealers SEMI JOIN dealers USING (dealer_id) ANTI JOIN deleted USING (dealer_id))
SELECT DISTINCT dealer_id,
    CASE WHEN NOT found THEN 'not_found' WHEN dealer_id IN (FROM deleted) THEN 'deleted' ELSE 'refused' END AS status,
    (SELECT count(*) FROM removed l WHERE l.dealer_id = r.dealer_id) AS links_removed,
    (SELECT count(*) FROM removed l WHERE l.dealer_id = r.dealer_id AND car_id NOT IN (FROM offered)) AS cars_unlisted
FROM requests r
