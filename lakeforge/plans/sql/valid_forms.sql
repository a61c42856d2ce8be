-- uses listed_prelude
SELECT response_id, position, form_id, code FROM valid
