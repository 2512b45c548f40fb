-- Calls that stored fewer distinct rows than were sent.
WITH f AS (SELECT DISTINCT fetch_id, feed, country_code, logical_date, status, fetched_at FROM fetches),
w AS (SELECT max_by(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM f WHERE status = 'ok' GROUP BY feed, country_code, logical_date),
s AS (SELECT fetch_id, count(*) AS n FROM (SELECT DISTINCT fetch_id, ts, label, metric FROM readings) GROUP BY fetch_id)
SELECT r.fetch_id, f.feed, f.country_code, f.logical_date, f.status, r.row_count AS sent_rows, coalesce(s.n, 0) AS stored_rows,
       r.row_count - coalesce(s.n, 0) AS lost_rows, r.fetch_id IN (SELECT fetch_id FROM w) AS in_use
FROM receipts r LEFT JOIN f USING (fetch_id) LEFT JOIN s USING (fetch_id)
WHERE r.row_count > coalesce(s.n, 0)
