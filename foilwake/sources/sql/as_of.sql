TIMESTAMPTZ '2026-05-16 16:00:00+00'
