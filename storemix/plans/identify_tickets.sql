-- Every till line keyed by its composite ticket id, measures renamed.
select strftime(dat_vte, '%Y%m%d') || '~' || cast(num_tic as varchar) || '~'
       || cast(heu_tic as varchar) || '~' || cast(num_cai as varchar) || '~'
       || cast(num_ett as varchar) || '~' || cast(num_typett as varchar) || '~'
       || cast(num_bu as varchar) as customer_sale_id,
       dat_vte as customer_sale_date, num_ett as entity_number, num_rgrpcli as client_id,
       num_cde, num_ligcde, num_bulvte, num_art, mnt_ttcdevbu as ca_ttc, mnt_ht as ca_ht,
       mnt_mrg as marge, qte_art as qte
from ticket_lines
