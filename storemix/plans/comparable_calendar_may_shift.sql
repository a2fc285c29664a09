-- Comparable-day calendar with a comparable 1 May moved seven days earlier.
select dat_ref,
       case when month(dat_decalcalen) = 5 and day(dat_decalcalen) = 1
            then dat_decalcalen - 7 else dat_decalcalen end as dat_decalcalen
from comparable_dates
