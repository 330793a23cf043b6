SELECT * FROM revenue_fact
