SELECT * FROM g_customers
