SELECT LineSeq, Ordered AS PODate, Received AS ReceivingDate, LeadDays,
       (LeadDays IS NOT NULL)::BIGINT AS LeadDayCount
FROM purchase_lines
