-- Distinct sessions reaching each stage over the whole stream.
SELECT stage, stage_order, count(DISTINCT session_id) AS sessions_reached FROM web_events GROUP BY 1, 2
