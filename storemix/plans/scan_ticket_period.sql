-- Till lines sold from 2022-01-01 to today.
select * from ticket_lines where dat_vte between date '2022-01-01' and current_date
