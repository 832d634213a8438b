WITH instants AS (
    SELECT car_id, created_at, list(service_id) AS services,
        epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY car_id ORDER BY created_at)) AS pause
    FROM car_links
    WHERE service_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY car_id, created_at
),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 28800000000)
        OVER (PARTITION BY car_id ORDER BY created_at) AS visit_number
    FROM instants
)
SELECT car_id, visit_number, min(created_at) AS started_at, max(created_at) AS ended_at,
    len(list_distinct(flatten(list(services)))) AS service_count,
    first(pause ORDER BY created_at) // 86400000000 AS days_since_previous
FROM numbered
GROUP BY ALL
