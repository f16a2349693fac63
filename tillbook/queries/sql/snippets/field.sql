{value fields[list_position(header, '$1')]} AS $1
