WITH requests AS (
    SELECT DISTINCT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE table_name = 'client_records' AND verb = 'insert'
),
flagged AS (
    SELECT id, firstname, lastname, email, phone,
        coalesce(email IN (SELECT body ->> 'email' FROM requests), false) AS by_email,
        coalesce(phone IN (SELECT body ->> 'phone' FROM requests), false) AS by_phone
    FROM client_records
)
SELECT * FROM flagged WHERE by_email OR by_phone
