WITH holds (parent_table, parent_id, child_table, child_id) AS (
    SELECT 'cars', p.id, 'car_profiles', car_id FROM cars p JOIN car_profiles ON car_id = p.id
    UNION SELECT 'cars', p.id, 'car_sales', s.id FROM cars p JOIN car_sales s ON car_id = p.id
    UNION SELECT 'client_records', p.id, 'car_sales', s.id FROM client_records p JOIN car_sales s ON client_id = p.id
    UNION SELECT 'dealers', dealer_id, 'car_sales', id FROM dealers JOIN car_sales USING (dealer_id)
    UNION SELECT 'lookups', p.id, 'media', m.id
        FROM lookups p JOIN media m ON media_type_id = p.id AND kind = 'media_types'
),
targets AS (
    SELECT table_name AS parent_table,
        CASE table_name
            WHEN 'cars' THEN car_id WHEN 'client_records' THEN client_id WHEN 'dealers' THEN dealer_id ELSE lookup_id
        END AS parent_id
    FROM write_requests
    WHERE verb = 'delete'
)
SELECT * FROM holds SEMI JOIN targets USING (parent_table, parent_id)
