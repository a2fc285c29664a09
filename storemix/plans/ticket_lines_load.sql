-- Till lines whose seven ticket-id parts are all present.
select * from ticket_lines
where dat_vte is not null and num_tic is not null and heu_tic is not null
  and num_cai is not null and num_ett is not null and num_typett is not null
  and num_bu is not null
