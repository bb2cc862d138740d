SELECT row_id, contest_id, changed_on, strftime(changed_on, '%d/%m/%Y') AS changed_on_label
FROM change_log
