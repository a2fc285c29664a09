-- Visitors per store and day over the whole counter feed, staff and passage zones dropped.
select cast(try_strptime(date, '%Y%m%d') as date) as count_date,
       case when regexp_full_match(trim(store_id), '[0-9]+')
            then try_cast(trim(store_id) as bigint) end as entity_number,
       cast(sum(coalesce(enters, 0)) as bigint) as nb_visiteurs
from footfall
where zone_name is not null and lower(zone_name) not like '%ssa%'
group by all
