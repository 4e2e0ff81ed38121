SELECT username, password_hash, salt, put_at FROM account_puts
QUALIFY row_number() OVER (PARTITION BY username
    ORDER BY put_at DESC, password_hash DESC NULLS LAST, salt DESC NULLS LAST) = 1
