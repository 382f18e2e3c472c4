-- Change-log rows: edits outside the log sheet and new sheets.
SELECT seq, logged_at AS time, event, workbook, sheet,
       CASE WHEN event = 'Edit' THEN address ELSE '' END AS name_or_addr, '' AS more
FROM workbook_events WHERE (event = 'Edit' AND sheet <> 'Store') OR event = 'NewSheet'
