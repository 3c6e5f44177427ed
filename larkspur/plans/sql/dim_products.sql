SELECT * FROM g_products
