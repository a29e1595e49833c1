SELECT * FROM {{call_reach_rate}} a
UNION ALL SELECT * FROM {{lead_sla_rate}} b
UNION ALL SELECT * FROM {{quality_pass_rate}} c
UNION ALL SELECT * FROM {{contact_pressure_share}} d
