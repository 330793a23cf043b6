"""Jobs that load spreadsheet rows into the income-statement fact and maintain the ledger tables."""
