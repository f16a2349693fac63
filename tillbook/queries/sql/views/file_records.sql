SELECT * FROM file_lines JOIN file_headers USING (file_id) WHERE record_no > 0 AND absent = []
