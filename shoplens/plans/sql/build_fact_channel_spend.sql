-- Monthly spend per channel from the latest report of each day and campaign.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY spend_date, campaign_id ORDER BY reported_at DESC) AS rn FROM ad_spend) WHERE rn = 1
)
SELECT channel_id, strftime(spend_date, '%Y-%m') AS year_month, coalesce(sum(spend_amount), 0) AS spend_amount FROM latest GROUP BY 1, 2
