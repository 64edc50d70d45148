coalesce(gnss_position_latitude BETWEEN -90 AND 90 AND gnss_position_longitude BETWEEN -180 AND 180, false)
