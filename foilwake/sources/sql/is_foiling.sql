coalesce(lower(foiling) = 'foiling', false)
