WITH fitted AS (
    SELECT DISTINCT car_id, feature_id
    FROM car_links
    WHERE feature_id IN (SELECT id FROM lookups WHERE kind = 'features')
),
priced AS (
    SELECT car_id, model, CAST(price * 100 AS HUGEINT) AS cents
    FROM car_profiles
    WHERE model IS NOT NULL AND price IS NOT NULL
),
sides AS (
    SELECT p.model, o.feature_id,
        count(f.car_id) AS cars_with,
        count(*) - count(f.car_id) AS cars_without,
        sum(cents) FILTER (f.car_id IS NOT NULL) * cars_without
            - sum(cents) FILTER (f.car_id IS NULL) * cars_with AS gap,
        CAST(cars_with AS HUGEINT) * cars_without AS n
    FROM priced p
    JOIN (SELECT DISTINCT model, feature_id FROM priced JOIN fitted USING (car_id)) o ON o.model = p.model
    LEFT JOIN fitted f ON f.car_id = p.car_id AND f.feature_id = o.feature_id
    GROUP BY p.model, o.feature_id
)
SELECT model, feature_id, name AS feature_name, cars_with, cars_without,
    CAST(CAST(sign(gap) * ((2 * abs(gap) + n) // (2 * n)) AS BIGINT) * 0.01 AS DECIMAL(13, 2)) AS price_premium
FROM sides JOIN lookups ON id = feature_id
WHERE cars_without > 0
