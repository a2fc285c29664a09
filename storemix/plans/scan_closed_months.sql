-- Store checkout rows from 2023-01-01 to the last day of the previous month.
select * from store_day_checkouts
where dat_vte between date '2023-01-01' and cast(date_trunc('month', current_date) as date) - 1
