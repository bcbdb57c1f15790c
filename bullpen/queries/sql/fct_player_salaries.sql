-- needs: stg_salaries, stg_players, stg_teams
SELECT s.player_id || '_' || CAST(s.year AS VARCHAR) AS player_salary_id,
       s.player_id, p.full_name, p.position, p.position_abbreviation, s.year, s.salary,
       s.salary_millions, t.team_name, t.league, t.division,
       coalesce(p.position = 'Pitcher', false) AS is_pitcher,
       make_date(s.year, 1, 1) AS season_date
FROM stg_salaries s
LEFT JOIN stg_players p ON s.player_id = p.player_id
LEFT JOIN stg_teams t ON s.team_id = t.team_id
