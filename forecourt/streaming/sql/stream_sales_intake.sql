WITH screened AS (
    SELECT DISTINCT id, car_id,
        CASE
            WHEN car_id IS NULL OR client_id IS NULL OR dealer_id IS NULL OR sold_at IS NULL
                OR sale_price IS NULL OR sale_price < 0 THEN 'invalid'
            WHEN car_id NOT IN (SELECT id FROM cars) OR client_id NOT IN (SELECT id FROM client_records)
                OR dealer_id NOT IN (SELECT dealer_id FROM dealers) THEN 'unknown_reference'
        END AS flaw
    FROM car_sales
)
SELECT id, car_id,
    coalesce(flaw, IF(id = min(id) OVER (PARTITION BY car_id, flaw), 'accepted', 'already_sold')) AS status
FROM screened
