SELECT arquivo, count(*) AS rows_in, count(*) FILTER (dropped) AS rows_dropped,
    count(*) FILTER (NOT dropped AND id_tempo IS NULL) AS no_tempo,
    count(*) FILTER (NOT dropped AND id_item IS NULL) AS no_item,
    count(*) FILTER (NOT dropped AND id_natureza IS NULL) AS no_natureza,
    count(*) FILTER (NOT dropped AND id_detalhe IS NULL) AS no_detalhe,
    count(*) FILTER (NOT dropped AND id_conta IS NULL) AS no_conta,
    count(*) FILTER (NOT dropped AND id_regcid IS NULL) AS no_regcid,
    count(total_re) FILTER (NOT dropped AND valor IS NULL) AS bad_amounts,
    count(*) FILTER (NOT dropped AND total_re IS NULL) AS null_amounts,
    no_tempo + no_item + no_natureza + no_detalhe + no_conta + no_regcid + bad_amounts = 0 AS passed
FROM ledger_fates GROUP BY arquivo
