SELECT *, year(data_pedido)::INTEGER AS report_year FROM all_years_report
