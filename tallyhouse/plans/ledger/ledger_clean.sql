SELECT arquivo, linha, conta, city_name, id_cidade, id_regcid, id_regional, data, ano,
    month(data)::INT AS numero_mes,
    ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month(data)] AS nome_mes
FROM ledger_fates WHERE NOT dropped
