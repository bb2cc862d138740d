SELECT contest_id, entity,
       avg(score) FILTER (scenario = 'united centre') AS united_centre,
       avg(score) FILTER (scenario = 'split centre') AS split_centre,
       avg(score) FILTER (scenario = 'joint left') AS joint_left,
       avg(score) FILTER (scenario = 'joint right') AS joint_right,
       avg(score) FILTER (scenario = 'no incumbent') AS no_incumbent,
       avg(score) FILTER (scenario = 'open field') AS open_field
FROM readings GROUP BY ALL
HAVING coalesce(united_centre, split_centre, joint_left, joint_right, no_incumbent, open_field)
    IS NOT NULL
