WITH c AS (
  SELECT 'accepted_values:owners.city_tier' AS check_name, COUNT(city_tier) AS checked,
         COUNT(*) FILTER (WHERE city_tier IS NOT NULL AND city_tier NOT IN ('T1', 'T2', 'T3', 'T4')) AS failed FROM owners
  UNION ALL
  SELECT 'accepted_values:owners.acquisition_channel' AS check_name, COUNT(acquisition_channel) AS checked,
         COUNT(*) FILTER (WHERE acquisition_channel IS NOT NULL AND acquisition_channel NOT IN ('dealer_qr', 'app_store', 'owner_message', 'service_center', 'referral', 'brand_app')) AS failed FROM owners
  UNION ALL
  SELECT 'accepted_values:owners.lifecycle_stage' AS check_name, COUNT(lifecycle_stage) AS checked,
         COUNT(*) FILTER (WHERE lifecycle_stage IS NOT NULL AND lifecycle_stage NOT IN ('new_owner', 'active_owner', 'renewal_due', 'dormant', 'service_due')) AS failed FROM owners
  UNION ALL
  SELECT 'accepted_values:owners.marketing_consent' AS check_name, COUNT(marketing_consent) AS checked,
         COUNT(*) FILTER (WHERE marketing_consent IS NOT NULL AND marketing_consent NOT IN ('opt_in', 'limited', 'opt_out')) AS failed FROM owners
  UNION ALL
  SELECT 'accepted_values:variant_assignments.variant' AS check_name, COUNT(variant) AS checked,
         COUNT(*) FILTER (WHERE variant IS NOT NULL AND variant NOT IN ('control', 'treatment', 'holdout')) AS failed FROM variant_assignments
  UNION ALL
  SELECT 'accepted_values:touches.channel' AS check_name, COUNT(channel) AS checked,
         COUNT(*) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('app_card', 'push', 'sms', 'call_center', 'dealer_lead', 'organic')) AS failed FROM touches
  UNION ALL
  SELECT 'accepted_values:touches.touch_status' AS check_name, COUNT(touch_status) AS checked,
         COUNT(*) FILTER (WHERE touch_status IS NOT NULL AND touch_status NOT IN ('delivered', 'failed')) AS failed FROM touches
  UNION ALL
  SELECT 'accepted_values:app_events.event_name' AS check_name, COUNT(event_name) AS checked,
         COUNT(*) FILTER (WHERE event_name IS NOT NULL AND event_name NOT IN ('app_login', 'feature_use', 'remote_command', 'screen_view', 'content_exposure', 'content_click', 'purchase_intent', 'order_create', 'push_unsubscribe')) AS failed FROM app_events
  UNION ALL
  SELECT 'accepted_values:purchases.purchase_status' AS check_name, COUNT(purchase_status) AS checked,
         COUNT(*) FILTER (WHERE purchase_status IS NOT NULL AND purchase_status NOT IN ('paid', 'refunded')) AS failed FROM purchases
  UNION ALL
  SELECT 'accepted_values:call_contacts.contact_status' AS check_name, COUNT(contact_status) AS checked,
         COUNT(*) FILTER (WHERE contact_status IS NOT NULL AND contact_status NOT IN ('reached', 'no_answer', 'invalid_window')) AS failed FROM call_contacts
  UNION ALL
  SELECT 'accepted_values:dealer_leads.lead_status' AS check_name, COUNT(lead_status) AS checked,
         COUNT(*) FILTER (WHERE lead_status IS NOT NULL AND lead_status NOT IN ('converted', 'contacted', 'open', 'closed_lost')) AS failed FROM dealer_leads
)
SELECT * FROM {{check_result_columns}} r
