SELECT run_id, document
FROM (SELECT run_id, try_cast(body AS JSON) AS document FROM metric_files WHERE file_name = 'tuning.json')
WHERE json_type(document) = 'OBJECT'
