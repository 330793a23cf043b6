SELECT * FROM revenue_fact WHERE mes = '2025-12-01'
