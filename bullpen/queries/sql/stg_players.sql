-- needs:
SELECT player_id, first_name, last_name, position, birth_date, height, weight, throws, bats,
       first_name || ' ' || last_name AS full_name,
       CASE position
         WHEN 'Pitcher' THEN 'P' WHEN 'Catcher' THEN 'C' WHEN 'First Base' THEN '1B'
         WHEN 'Second Base' THEN '2B' WHEN 'Third Base' THEN '3B' WHEN 'Shortstop' THEN 'SS'
         WHEN 'Left Field' THEN 'LF' WHEN 'Center Field' THEN 'CF' WHEN 'Right Field' THEN 'RF'
         ELSE position END AS position_abbreviation
FROM (
  SELECT trim(player_id) AS player_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
         trim(position) AS position, birth_date, height, weight, trim(throws) AS throws, trim(bats) AS bats
  FROM raw_players
) p
