SELECT row_id, indicator, value, unit,
       printf('%.1f', value) || coalesce(' ' || unit, '') AS value_label
FROM indicators
