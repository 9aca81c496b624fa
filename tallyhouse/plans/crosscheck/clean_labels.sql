SELECT LineSeq, VendorName, Description, Classification FROM sales_lines
