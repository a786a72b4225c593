SELECT request_id, field, value
FROM (SELECT DISTINCT request_id, COLUMNS(* EXCLUDE (request_id, submitted_at, preset, selected_genres))::DOUBLE
      FROM score_requests) UNPIVOT (value FOR field IN (COLUMNS(* EXCLUDE request_id)))
WHERE NOT isnan(value)
