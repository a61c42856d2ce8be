SELECT code, doc FROM form_store WHERE code IN (SELECT code FROM form_requests WHERE action = 'get' AND code IS NOT NULL)
