SELECT asset_id, timestamp_text AS timestamp FROM ({{boat_events}})
