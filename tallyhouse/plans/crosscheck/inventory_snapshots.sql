SELECT Brand, Description,
       sum(if(Opening, onHand, 0))::DOUBLE AS BeginningInventoryUnits,
       sum(if(Opening, onHand * Price, 0))::DOUBLE AS BeginningInventoryRetailValue,
       sum(if(Opening, 0, onHand))::DOUBLE AS EndingInventoryUnits,
       sum(if(Opening, 0, onHand * Price))::DOUBLE AS EndingInventoryRetailValue
FROM stock_counts
GROUP BY ALL
