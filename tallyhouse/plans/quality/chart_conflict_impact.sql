SELECT loser.linha, winner.linha AS winning_linha, conta, loser.item AS old_item,
    winner.item AS new_item, loser.natureza <> winner.natureza AS changes_natureza,
    count(valor) AS entries, coalesce(sum(valor), 0)::DECIMAL(24,2) AS valor
FROM chart_rows loser JOIN chart winner USING (conta) LEFT JOIN booked USING (conta)
WHERE loser.natureza <> winner.natureza OR loser.item <> winner.item
    OR loser.detalhe <> winner.detalhe
GROUP BY ALL
