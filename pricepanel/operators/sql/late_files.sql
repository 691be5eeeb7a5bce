SELECT file_path, stamp AS snapshot_at, landed_at, epoch_us(landed_at - stamp) / 60000000.0 AS minutes_late
FROM (SELECT file_path, landed_at,
             CAST(strptime(regexp_extract(file_path, 'at=([0-9]{8}T[0-9]{6}\.[0-9]{6})Z', 1), '%Y%m%dT%H%M%S.%f') AS TIMESTAMP)
               AT TIME ZONE 'UTC' AS stamp
      FROM landing_files) f
WHERE epoch_us(landed_at - stamp) > 10 * 60000000
