CAST(coalesce(list_position(
    ['prestart', 'up1', 'down1', 'up2', 'down2', 'up3', 'down3', 'up4', 'down4', 'up5', 'postrace'], leg
) - 1, -1) AS BIGINT)
