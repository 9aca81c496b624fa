SELECT LineSeq, COLUMNS(['SalesQuantity', 'SalesDollars', 'ExciseTax'])::DOUBLE FROM sales_lines
