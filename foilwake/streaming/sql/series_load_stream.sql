SELECT measurement, boat, race_number, opponent, point_time, field, value FROM ({{message_points}})
