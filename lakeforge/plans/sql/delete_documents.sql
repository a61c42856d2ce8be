SELECT code, doc FROM form_store WHERE code NOT IN (SELECT code FROM form_requests WHERE action = 'delete' AND code IS NOT NULL)
