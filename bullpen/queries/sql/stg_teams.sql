-- needs:
SELECT team_id, team_name, city, state, league, division,
       city || ' ' || team_name AS full_team_name,
       CASE league WHEN 'National' THEN 'NL' WHEN 'American' THEN 'AL' ELSE league END AS league_abbreviation
FROM (
  SELECT trim(team_id) AS team_id, trim(team_name) AS team_name, trim(city) AS city, trim(state) AS state,
         trim(league) AS league, trim(division) AS division
  FROM raw_teams
) t
