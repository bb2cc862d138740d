SELECT row_id, contest_id, changed_on, nullif(kind, '') AS kind,
       nullif(description, '') AS description
FROM change_log
