WITH RECURSIVE marks AS (
    SELECT id, [translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                          'abcdefghijklmnopqrstuvwxyz')] AS mark
    FROM shop_users WHERE trim(email, ' ') != ''
    UNION ALL
    SELECT id, [first_name, last_name, street_address, postal_code] FROM shop_users
    WHERE first_name != '' AND last_name != '' AND street_address != '' AND postal_code != ''
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY mark) AS hub FROM marks
), links AS (
    SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes
), reached AS (
    SELECT id, id AS origin FROM shop_users
    UNION SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
), persons AS (
    SELECT id, min(origin) AS person_id FROM reached GROUP BY id
)
SELECT id, person_id, count(*) OVER (PARTITION BY person_id) AS n_accounts,
       count(DISTINCT email) OVER (PARTITION BY person_id) AS n_emails
FROM shop_users JOIN persons USING (id)
