-- Quarantine records dated after 2026-04-30T12:00:00 UTC minus 14 days.
select * from quarantine_records
where try_cast(year || '-' || month || '-' || day as date) > cast(timestamp '2026-04-30 12:00:00' - interval 14 day as date)
