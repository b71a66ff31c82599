-- One row per hit_uuid: the copy received first.
SELECT * FROM hit_log QUALIFY row_number() OVER (PARTITION BY hit_uuid ORDER BY received_at) = 1
