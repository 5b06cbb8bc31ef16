SELECT file_path, ready
FROM deliveries
