-- uses listed_prelude
SELECT code, count(DISTINCT form_id) AS forms, count(*) AS listings FROM valid GROUP BY code HAVING count(DISTINCT form_id) >= 2
