WITH k AS (SELECT DISTINCT username FROM account_puts),
f AS (SELECT username, lower(regexp_replace(username, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g')) AS folded FROM k)
SELECT folded, list_sort(list(username)) AS usernames, count(*) AS keys
FROM f GROUP BY folded HAVING count(*) >= 2
