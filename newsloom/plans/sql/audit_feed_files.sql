SELECT file_path, status, n_bytes, if(status = 'ok', len(records), 0) AS n_records, source_system FROM landed_files
