-- Error, warning and slow lines.
WITH parsed AS (
WITH p AS (
  SELECT file_name, line_no, regexp_matches(value, '\[(.*?)\] \[(INFO|WARN|ERROR|DEBUG)\](.*)') AS ok,
         regexp_extract(value, '\[(.*?)\] \[(INFO|WARN|ERROR|DEBUG)\](.*)', ['t', 'l', 'm']) AS g
  FROM app_logs
)
SELECT file_name, line_no,
       CASE WHEN ok THEN g.t END AS time_text, CASE WHEN ok THEN g.l END AS level,
       CASE WHEN ok THEN g.m END AS message,
       CASE WHEN NOT ok THEN 'unparsed' WHEN g.l = 'ERROR' THEN 'error' WHEN g.l = 'WARN' THEN 'warning'
            WHEN contains(g.m, 'slow') THEN 'slow' WHEN g.l = 'DEBUG' AND contains(g.m, 'Request:') THEN 'request'
            ELSE 'other' END AS class
FROM p
)
SELECT p.file_name, p.line_no, p.class, a.value FROM parsed p JOIN app_logs a USING (file_name, line_no)
WHERE p.class IN ('error', 'warning', 'slow')
