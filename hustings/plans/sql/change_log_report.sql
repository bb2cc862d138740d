SELECT row_id, contest_id,
       row_number() OVER (PARTITION BY contest_id ORDER BY changed_on DESC NULLS LAST, row_id)
           AS position,
       strftime(changed_on, '%d/%m/%Y') AS date_label, kind, description
FROM change_log
