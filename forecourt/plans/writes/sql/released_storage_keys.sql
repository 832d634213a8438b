WITH files AS (
    SELECT DISTINCT id, storage_key,
        coalesce(id IN (SELECT media_id FROM write_requests WHERE table_name = 'media' AND verb = 'delete'), false) AS deleted
    FROM media
    WHERE NOT regexp_full_match(storage_key, ' *')
)
SELECT storage_key, count(*) AS deleted_files
FROM files
GROUP BY storage_key
HAVING bool_and(deleted)
