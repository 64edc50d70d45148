SELECT count(*) AS files_found, count(*) FILTER (ok) AS files_analysed, count(*) FILTER (NOT ok) AS files_failed
FROM ({{log_profile_report}})
