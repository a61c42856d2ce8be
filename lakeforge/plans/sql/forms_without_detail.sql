-- uses listed_prelude
SELECT DISTINCT form_id FROM valid WHERE form_id IS NOT NULL AND form_id NOT IN (SELECT form_id FROM form_details)
