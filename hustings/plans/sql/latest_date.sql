SELECT contest_id, scenario, max(field_end) AS latest_date FROM race_rows GROUP BY ALL
