-- The published calendar holds exactly the source rows.
select * from comparable_dates
