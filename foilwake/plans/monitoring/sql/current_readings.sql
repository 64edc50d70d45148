SELECT * FROM ({{metric_readings}})
WHERE ts > {{as_of}} - INTERVAL 5 MINUTE AND ts <= {{as_of}}
QUALIFY row_number() OVER (PARTITION BY {{series_key}} ORDER BY ts DESC) = 1
