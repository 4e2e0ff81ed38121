WITH p AS (SELECT DISTINCT * FROM account_puts),
c AS (SELECT username, put_at, CASE
        WHEN password_hash IS NULL THEN 'null_hash'
        WHEN salt IS NULL THEN 'null_salt'
        WHEN NOT regexp_full_match(password_hash, '\$[^$]+\$[0-9]+\$[^$]+\$[^$]+') THEN 'bad_format'
        WHEN salt <> split_part(password_hash, '$', 4) THEN 'salt_mismatch' END AS problem
      FROM p)
SELECT * FROM c WHERE problem IS NOT NULL
