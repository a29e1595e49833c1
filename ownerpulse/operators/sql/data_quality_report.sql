SELECT * FROM {{dq_users_have_vehicle}} a
UNION ALL SELECT * FROM {{dq_event_after_registration}} b
UNION ALL SELECT * FROM {{dq_order_touchpoint}} c
UNION ALL SELECT * FROM {{dq_order_sequence}} d
UNION ALL SELECT * FROM {{dq_non_negative_money}} e
UNION ALL SELECT * FROM {{dq_variant_balance}} f
UNION ALL SELECT * FROM {{dq_contact_pressure_guardrail}} g
