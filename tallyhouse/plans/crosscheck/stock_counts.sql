-- Cleaned rows of both stock counts.
SELECT Opening, Store, Brand,
       {label: c.Description} AS Description,
       {amount: c.onHand} AS onHand,
       {amount: c.Price} AS Price
FROM (SELECT true AS Opening, * FROM begin_inventory UNION ALL SELECT false, * FROM end_inventory) AS c
