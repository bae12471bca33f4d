SELECT assets.*, name, surname
FROM assets JOIN investors USING (client_id)
