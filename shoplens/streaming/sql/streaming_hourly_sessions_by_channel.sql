-- Per event-time hour and channel: distinct events and distinct sessions with a session start.
SELECT date_trunc('hour', stage_timestamp) AS window_start, channel_id, count(DISTINCT event_id) AS events,
       count(DISTINCT CASE WHEN stage = 'session_start' THEN session_id END) AS session_starts
FROM web_events GROUP BY 1, 2
