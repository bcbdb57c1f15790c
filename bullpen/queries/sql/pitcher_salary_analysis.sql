-- needs: fct_player_salaries
WITH pitchers AS (
  SELECT * FROM fct_player_salaries WHERE is_pitcher AND year >= 2019
),
totals AS (
  SELECT year, count(DISTINCT player_id) AS total_pitchers,
         CAST(sum(salary_millions) AS DECIMAL(28,6)) AS team_total_salary_millions,
         CAST(sum(salary_millions) AS DOUBLE) / count(salary_millions) AS team_avg_salary_millions,
         min(salary) AS min_salary, max(salary) AS max_salary
  FROM pitchers GROUP BY year
)
SELECT p.year, p.player_id, p.full_name, p.salary, p.salary_millions,
       CAST(t.total_pitchers AS BIGINT) AS total_pitchers, t.team_total_salary_millions,
       t.team_avg_salary_millions, t.min_salary, t.max_salary
FROM pitchers p LEFT JOIN totals t ON p.year = t.year
ORDER BY p.year DESC NULLS FIRST, p.salary DESC NULLS FIRST
