(CASE WHEN regexp_full_match($1, '[ \t-\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t-\r]*')
    THEN TRY_CAST($1 AS DECIMAL(20, 4)) END)
