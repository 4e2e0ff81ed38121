WITH items AS (
    SELECT username, password_hash, salt, put_at FROM account_puts
    QUALIFY row_number() OVER (PARTITION BY username
        ORDER BY put_at DESC, password_hash DESC NULLS LAST, salt DESC NULLS LAST) = 1),
names AS (SELECT username, count(*) AS attempts FROM login_attempts GROUP BY username)
SELECT n.username, attempts, i.username IS NOT NULL AS found, password_hash, salt, put_at
FROM names n LEFT JOIN items i ON n.username = i.username
