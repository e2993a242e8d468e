-- The distinct events, and the valid rates among them.
feed AS (
    SELECT DISTINCT * EXCLUDE (received_at),
           epoch_us(received_at) > (ts + 604800) * 1000000 AS is_late,
           DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS rating_date
    FROM rating_events
),
rates AS (SELECT * FROM feed WHERE event_kind = 'rate' AND user_id IS NOT NULL AND rating BETWEEN 0.5 AND 5)
