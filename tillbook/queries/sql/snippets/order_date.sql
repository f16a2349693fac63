(CASE
    WHEN contains($1, '0000') THEN NULL
    WHEN regexp_full_match($1, '\d\d\d\d-\d\d?-\d\d?') THEN try_strptime($1, '%Y-%m-%d')
    WHEN regexp_full_match($1, '\d\d?/\d\d?/\d\d\d\d') THEN try_strptime($1, '%d/%m/%Y')
    WHEN regexp_full_match($1, '\d\d?-\d\d?-\d\d\d\d') THEN try_strptime($1, '%m-%d-%Y')
END)::DATE
