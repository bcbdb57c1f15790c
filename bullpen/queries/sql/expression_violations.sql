-- needs: fct_player_salaries
SELECT * FROM fct_player_salaries
WHERE NOT (team_name IS NOT NULL AND salary > 0)
