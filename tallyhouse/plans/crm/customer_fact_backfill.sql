SELECT data, id_regional_crm, id_cidade_crm, tipo_documento, id_tempo, id_regional, id_cidade,
    qtde_contratos, aguardando_conexao, cancelado, conectado_ativo, conectado_inadimplente_parcial,
    conectado_inadimplente_total, inadimplente, pausado, total_clientes_ativos, loaded
FROM customer_fact
