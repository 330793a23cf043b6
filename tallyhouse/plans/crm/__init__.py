"""Jobs that build customer and revenue facts from CRM package snapshots and invoices."""
