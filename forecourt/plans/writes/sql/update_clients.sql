WITH requests AS (
    SELECT DISTINCT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE table_name = 'client_records' AND verb = 'update'
),
typed AS (
    SELECT request_id, requested_at, client_id, body,
        left(body ->> 'firstname', 50) || rtrim(substr(body ->> 'firstname', 51), ' ') AS firstname,
        left(body ->> 'lastname', 50) || rtrim(substr(body ->> 'lastname', 51), ' ') AS lastname,
        left(body ->> 'email', 120) || rtrim(substr(body ->> 'email', 121), ' ') AS email,
        left(body ->> 'phone', 16) || rtrim(substr(body ->> 'phone', 17), ' ') AS phone
    FROM requests
    WHERE body IS NOT NULL
),
valid AS (
    SELECT * FROM typed
    WHERE (
        (json_exists(body, 'firstname') AND firstname IS NULL)
        OR (json_exists(body, 'lastname') AND lastname IS NULL)
        OR (json_exists(body, 'phone') AND phone IS NULL) OR length(firstname) > 50
        OR length(lastname) > 50 OR length(email) > 120 OR length(phone) > 16
        OR regexp_full_match(firstname, ' *') OR regexp_full_match(lastname, ' *')
        OR NOT regexp_full_match(phone, '\+[1-9][0-9]{7,14}')
    ) IS NOT TRUE
),
latest AS (
    SELECT client_id AS id, max(requested_at) AS updated_at,
        last([firstname] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'firstname')) AS firstname,
        last([lastname] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'lastname')) AS lastname,
        last([email] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'email')) AS email,
        last([phone] ORDER BY requested_at, request_id) FILTER (json_exists(body, 'phone')) AS phone
    FROM valid
    GROUP BY client_id
)
SELECT id,
    IF(u.firstname IS NULL, t.firstname, u.firstname[1]) AS firstname,
    IF(u.lastname IS NULL, t.lastname, u.lastname[1]) AS lastname,
    IF(u.email IS NULL, t.email, u.email[1]) AS email,
    IF(u.phone IS NULL, t.phone, u.phone[1]) AS phone,
    t.created_at, coalesce(u.updated_at, t.updated_at) AS updated_at
FROM client_records t LEFT JOIN latest u USING (id)
