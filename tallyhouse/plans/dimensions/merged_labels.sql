SELECT dimensao, label, id_membro FROM members WHERE dimensao NOT IN ('cidade', 'regional')
UNION ALL
SELECT *, NULL FROM (
    SELECT unnest(['conta', 'item', 'detalhe', 'natureza']),
        unnest([upper(conta), item, detalhe, natureza]) AS label FROM ledger
    EXCEPT SELECT dimensao, label FROM members
) WHERE label <> ''
