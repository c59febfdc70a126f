-- Rejected records per processing day and error text.
select year, month, day, error,
       cast(count(*) as bigint) as records,
       cast(count(distinct payload) as bigint) as distinct_payloads,
       cast(count_if(payload = 'Unknown payload') as bigint) as undecodable
from quarantine_records
group by 1, 2, 3, 4
