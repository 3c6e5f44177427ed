SELECT * FROM g_fact
