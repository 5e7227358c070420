-- Accounts tied together by emails and phones, through chains of any length.
WITH RECURSIVE contact AS (
    SELECT usr_id, 'email' AS kind, lower(trim(email, ' ')) AS address
    FROM app_user WHERE trim(email, ' ') <> ''
    UNION
    SELECT usr_id, 'phone', regexp_replace(tel, '[^0-9]', '', 'g')
    FROM (SELECT usr_id, unnest([tel1, tel2]) AS tel FROM app_user)
    WHERE regexp_matches(tel, '[1-9]')
),
link AS (
    SELECT a.usr_id AS id, b.usr_id AS other FROM contact a JOIN contact b USING (kind, address)
),
reached(id, other) AS (
    SELECT usr_id, usr_id FROM app_user
    UNION
    SELECT reached.id, link.other FROM reached JOIN link ON link.id = reached.other
)
SELECT id AS usr_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
