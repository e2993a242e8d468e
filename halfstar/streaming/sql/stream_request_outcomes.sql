WITH $feed
SELECT request_id, event_id, rating, timely.ts - r.ts AS wait_seconds
FROM score_requests r LEFT JOIN (SELECT * FROM rates WHERE NOT is_late) timely
    ON timely.user_id = r.user_id AND timely.movie_id = r.movie_id AND timely.ts >= r.ts AND timely.ts <= r.ts + 86400
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY timely.ts, event_id) = 1
