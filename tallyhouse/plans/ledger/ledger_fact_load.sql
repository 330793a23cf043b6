SELECT * FROM ledger_fact
