SELECT arquivo, e.linha, conta, tidy_item AS item, tidy_detalhe AS detalhe,
    tidy_natureza AS natureza, valor AS valorg
FROM read_entries e LEFT JOIN chart USING (conta)
