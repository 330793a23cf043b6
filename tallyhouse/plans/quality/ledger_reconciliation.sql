SELECT mes,
    CASE WHEN dropped THEN 'dropped' WHEN NOT sound THEN 'faulty'
        WHEN NOT loaded THEN 'held' ELSE 'loaded' END AS fate,
    count(*) AS entries, count(DISTINCT arquivo) AS workbooks,
    sum(if(e.valor > 0, e.valor, 0))::DECIMAL(24,2) AS credits,
    sum(if(e.valor < 0, e.valor, 0))::DECIMAL(24,2) AS debits
FROM ledger_fates e LEFT JOIN ledger_fact USING (arquivo, linha) GROUP BY ALL
