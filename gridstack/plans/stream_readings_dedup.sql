SELECT DISTINCT fetch_id, country_code, ts, label, metric, value FROM readings
