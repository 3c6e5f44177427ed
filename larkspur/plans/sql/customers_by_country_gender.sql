SELECT country, gender, count(*) AS customers FROM g_customers GROUP BY 1, 2
