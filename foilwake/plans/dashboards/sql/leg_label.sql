CASE
    WHEN leg_number = -1 THEN 'Unknow'
    WHEN leg_number = 0 THEN 'prestart'
    WHEN leg_number IN (1, 3, 5, 7) THEN 'Upwind ' || CAST((leg_number + 1) / 2 AS INTEGER)
    WHEN leg_number IN (2, 4, 6, 8) THEN 'Downwind ' || CAST(leg_number / 2 AS INTEGER)
    WHEN leg_number = 10 THEN 'Post race'
    WHEN leg_number = floor(leg_number) THEN printf('%.0f', leg_number)
END
