-- The latest report of each day and campaign.
SELECT spend_date, campaign_id, channel_id, spend_amount, reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY spend_date, campaign_id ORDER BY reported_at DESC) AS rn FROM ad_spend) WHERE rn = 1
