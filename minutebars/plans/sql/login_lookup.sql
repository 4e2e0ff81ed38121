WITH m AS (
    SELECT a.attempt_id, a.username, a.attempted_at, p.password_hash, p.salt, p.put_at
    FROM login_attempts a LEFT JOIN account_puts p
      ON p.username = a.username AND p.put_at <= a.attempted_at
    QUALIFY row_number() OVER (PARTITION BY a.attempt_id
        ORDER BY p.put_at DESC NULLS LAST, p.password_hash DESC NULLS LAST, p.salt DESC NULLS LAST) = 1)
SELECT attempt_id, username, attempted_at, put_at IS NOT NULL AS found, password_hash, salt FROM m
