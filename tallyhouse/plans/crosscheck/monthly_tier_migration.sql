SELECT now.ReviewMonth, earlier.PerformanceTier AS FromTier, now.PerformanceTier AS ToTier,
       count(*) AS Vendors, sum(now.Revenue)::DOUBLE AS Revenue
FROM monthly_vendors AS now
LEFT JOIN monthly_vendors AS earlier ON earlier.VendorNumber IS NOT DISTINCT FROM now.VendorNumber
  AND month(earlier.ReviewMonth) + 1 = month(now.ReviewMonth)
GROUP BY ALL
