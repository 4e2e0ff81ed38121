WITH m AS (
    SELECT a.attempt_id, a.username, a.attempted_at, bool_or(p.username IS NOT NULL) AS found
    FROM login_attempts a LEFT JOIN account_puts p
      ON p.username = a.username AND p.put_at <= a.attempted_at
    GROUP BY 1, 2, 3),
t AS (SELECT *, NOT found AND (username IS NULL OR regexp_full_match(username, '\s*')) AS blank FROM m)
SELECT CAST(attempted_at AS DATE) AS date, count(*) AS attempts, count(*) FILTER (WHERE found) AS found,
       count(*) FILTER (WHERE NOT found AND NOT blank) AS not_found, count(*) FILTER (WHERE blank) AS blank
FROM t GROUP BY 1
