-- The lines after each file's header.
SELECT file_path, ready, usable, header, unnest(body) AS fields
FROM deliveries
