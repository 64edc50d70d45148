coalesce(leg NOT IN ('prestart', 'postrace'), false)
