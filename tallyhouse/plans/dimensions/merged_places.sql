WITH crm AS (
    SELECT dimensao, id AS id_crm, tidy, folded FROM (
        SELECT 'cidade' AS dimensao, id, nomedacidade AS name FROM cidade
        UNION ALL SELECT 'regional', id, descricao FROM regional
    ) JOIN forms ON text = coalesce(name, '')
)
SELECT dimensao, id_crm, id_membro,
    CASE WHEN id_membro IS NULL THEN 'inserted'
        WHEN tidy <> '' AND crm.folded <> members.folded THEN 'updated' ELSE 'kept' END AS outcome,
    if(outcome = 'kept', nome, tidy)
FROM members FULL JOIN crm USING (dimensao, id_crm) WHERE dimensao IN ('cidade', 'regional')
