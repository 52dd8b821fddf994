SELECT * FROM totals WHERE order_year = 2025
