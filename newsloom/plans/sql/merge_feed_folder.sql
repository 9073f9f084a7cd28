SELECT * EXCLUDE (file_path, file_name, landed_at, record_no, author, topic_country) FROM combined
