SELECT * FROM vendor_brand_performance
