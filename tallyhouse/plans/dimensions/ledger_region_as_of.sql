SELECT arquivo, linha, data, id_cidade, valor, valid_versions, version_then AS id_regcid,
    region_then AS id_regional
FROM ledger_as_of
