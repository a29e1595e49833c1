SELECT DISTINCT event_id, owner_id, vehicle_id, event_ts, event_name, content_id, campaign_id, product_id, channel,
       touch_id, platform, app_version, props, ingested_at
FROM app_events
