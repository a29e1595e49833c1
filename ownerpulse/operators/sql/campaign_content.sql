WITH t AS (SELECT DISTINCT touch_id, campaign_id FROM touches)
SELECT t.touch_id, t.campaign_id, COALESCE(c.content_ids[1], 'CT-0000') AS content_id
FROM t LEFT JOIN campaign_catalog c ON c.campaign_id = t.campaign_id
