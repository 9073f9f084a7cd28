SELECT * FROM merged_archive
