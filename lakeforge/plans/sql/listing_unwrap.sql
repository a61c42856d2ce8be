-- uses listed_prelude
SELECT response_id, position, CAST(form AS VARCHAR) AS form FROM listed
