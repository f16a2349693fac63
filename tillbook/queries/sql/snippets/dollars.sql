(CASE WHEN round($1, 2) < 0 THEN '-$' ELSE '$' END || printf(
    '%,d.%02d', floor(abs(round($1, 2)))::BIGINT, (abs(round($1, 2)) % 1 * 100)::INTEGER
))
