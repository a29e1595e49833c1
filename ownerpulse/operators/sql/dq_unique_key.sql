WITH c AS (
  SELECT 'unique_key:owners.owner_id' AS check_name, (SELECT COUNT(*) FROM owners) AS checked,
         (SELECT COUNT(*) FROM owners) - (SELECT COUNT(*) FROM (SELECT DISTINCT owner_id FROM owners)) AS failed
  UNION ALL
  SELECT 'unique_key:owner_vehicles.vehicle_id' AS check_name, (SELECT COUNT(*) FROM owner_vehicles) AS checked,
         (SELECT COUNT(*) FROM owner_vehicles) - (SELECT COUNT(*) FROM (SELECT DISTINCT vehicle_id FROM owner_vehicles)) AS failed
  UNION ALL
  SELECT 'unique_key:owner_vehicles.owner_id' AS check_name, (SELECT COUNT(*) FROM owner_vehicles) AS checked,
         (SELECT COUNT(*) FROM owner_vehicles) - (SELECT COUNT(*) FROM (SELECT DISTINCT owner_id FROM owner_vehicles)) AS failed
  UNION ALL
  SELECT 'unique_key:owner_features.owner_id' AS check_name, (SELECT COUNT(*) FROM owner_features) AS checked,
         (SELECT COUNT(*) FROM owner_features) - (SELECT COUNT(*) FROM (SELECT DISTINCT owner_id FROM owner_features)) AS failed
  UNION ALL
  SELECT 'unique_key:variant_assignments.experiment_id+owner_id' AS check_name, (SELECT COUNT(*) FROM variant_assignments) AS checked,
         (SELECT COUNT(*) FROM variant_assignments) - (SELECT COUNT(*) FROM (SELECT DISTINCT experiment_id, owner_id FROM variant_assignments)) AS failed
  UNION ALL
  SELECT 'unique_key:touches.touch_id' AS check_name, (SELECT COUNT(*) FROM touches) AS checked,
         (SELECT COUNT(*) FROM touches) - (SELECT COUNT(*) FROM (SELECT DISTINCT touch_id FROM touches)) AS failed
  UNION ALL
  SELECT 'unique_key:app_events.event_id' AS check_name, (SELECT COUNT(*) FROM app_events) AS checked,
         (SELECT COUNT(*) FROM app_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT event_id FROM app_events)) AS failed
  UNION ALL
  SELECT 'unique_key:purchases.purchase_id' AS check_name, (SELECT COUNT(*) FROM purchases) AS checked,
         (SELECT COUNT(*) FROM purchases) - (SELECT COUNT(*) FROM (SELECT DISTINCT purchase_id FROM purchases)) AS failed
  UNION ALL
  SELECT 'unique_key:service_terms.term_id' AS check_name, (SELECT COUNT(*) FROM service_terms) AS checked,
         (SELECT COUNT(*) FROM service_terms) - (SELECT COUNT(*) FROM (SELECT DISTINCT term_id FROM service_terms)) AS failed
  UNION ALL
  SELECT 'unique_key:call_contacts.contact_id' AS check_name, (SELECT COUNT(*) FROM call_contacts) AS checked,
         (SELECT COUNT(*) FROM call_contacts) - (SELECT COUNT(*) FROM (SELECT DISTINCT contact_id FROM call_contacts)) AS failed
  UNION ALL
  SELECT 'unique_key:dealer_leads.lead_id' AS check_name, (SELECT COUNT(*) FROM dealer_leads) AS checked,
         (SELECT COUNT(*) FROM dealer_leads) - (SELECT COUNT(*) FROM (SELECT DISTINCT lead_id FROM dealer_leads)) AS failed
  UNION ALL
  SELECT 'unique_key:offer_catalog.product_id' AS check_name, (SELECT COUNT(*) FROM offer_catalog) AS checked,
         (SELECT COUNT(*) FROM offer_catalog) - (SELECT COUNT(*) FROM (SELECT DISTINCT product_id FROM offer_catalog)) AS failed
  UNION ALL
  SELECT 'unique_key:campaign_catalog.campaign_id' AS check_name, (SELECT COUNT(*) FROM campaign_catalog) AS checked,
         (SELECT COUNT(*) FROM campaign_catalog) - (SELECT COUNT(*) FROM (SELECT DISTINCT campaign_id FROM campaign_catalog)) AS failed
)
SELECT * FROM {{check_result_columns}} r
