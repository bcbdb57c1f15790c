-- needs: stg_players, stg_teams
SELECT p.player_id, p.full_name, p.position, p.position_abbreviation, p.birth_date, p.height,
       p.weight, p.throws, p.bats, t.team_name, t.city AS team_city, t.state AS team_state,
       t.league, t.division,
       CAST(year(DATE '2024-01-01') - year(p.birth_date) AS INTEGER) AS age,
       coalesce(p.position = 'Pitcher', false) AS is_pitcher
FROM stg_players p
LEFT JOIN (SELECT * FROM stg_teams WHERE team_id = 'TEAM1') t ON true
