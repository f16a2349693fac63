regexp_replace(lower({strip $1}), '(^|\D)0+(\d)', '\1\2', 'g')
