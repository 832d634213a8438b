WITH RECURSIVE fitted AS (
    SELECT DISTINCT car_id, feature_id
    FROM car_links
    WHERE feature_id IN (SELECT id FROM lookups WHERE kind = 'features')
),
shares AS (
    SELECT *, count(DISTINCT car_id) OVER () AS n,
        count(*) OVER (PARTITION BY feature_id) / count(DISTINCT car_id) OVER () AS share
    FROM fitted
),
subsets AS (
    SELECT car_id, [feature_id] AS feature_ids, share AS expected, n FROM shares
    UNION ALL
    SELECT s.car_id, list_append(feature_ids, feature_id), expected * share, s.n
    FROM subsets s JOIN shares f ON f.car_id = s.car_id AND feature_id > feature_ids[-1]
    WHERE len(feature_ids) < 4
)
SELECT feature_ids, count(*) AS cars_count, count(*) / n / any_value(expected) AS lift
FROM subsets
WHERE len(feature_ids) > 1
GROUP BY feature_ids, n
HAVING 100 * count(*) >= n
