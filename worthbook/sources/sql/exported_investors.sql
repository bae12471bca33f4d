SELECT client_id, nullif(name, '') AS name, nullif(surname, '') AS surname FROM investors
