WITH requests AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
),
links AS (
    SELECT car_id, dealer_id
    FROM (
        SELECT car_id, dealer_id, 'insert' AS verb, NULL AS requested_at, NULL AS request_id FROM cars_dealers
        UNION ALL
        SELECT car_id, dealer_id, verb, requested_at, request_id
        FROM requests
        WHERE table_name = 'cars_dealers' AND verb IN ('insert', 'delete')
    )
    GROUP BY ALL
    HAVING last(verb ORDER BY requested_at NULLS FIRST, request_id) = 'insert'
),
changes AS (
    SELECT car_id, requested_at, request_id,
        CASE WHEN regexp_full_match(trim(body ->> 'price', ' '), '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(trim(body ->> 'price', ' ') AS DECIMAL(12, 2)) END AS price
    FROM requests
    WHERE table_name = 'car_profiles' AND verb = 'update'
),
latest AS (
    SELECT * FROM changes
    WHERE price >= 0
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY requested_at DESC, request_id DESC) = 1
),
profiles AS (
    SELECT car_id, coalesce(latest.price, car_profiles.price) AS price
    FROM car_profiles
    LEFT JOIN latest USING (car_id)
    ANTI JOIN (SELECT car_id FROM requests WHERE table_name = 'car_profiles' AND verb = 'delete') USING (car_id)
),
totals AS (
    SELECT dealer_id, count(*) AS cars_count, count(price) AS n, CAST(sum(price) * 100 AS HUGEINT) AS cents,
        min(price) AS minimum_price, max(price) AS maximum_price
    FROM links JOIN profiles USING (car_id)
    GROUP BY ALL
)
SELECT dealer_id, dealer_name, cars_count,
    CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS BIGINT) * 0.01 AS DECIMAL(12, 2)) AS average_price,
    minimum_price, maximum_price
FROM totals JOIN dealers USING (dealer_id)
