SELECT adv_addr, sniffer_addr, datetime, count(*) AS copies
FROM location_history
GROUP BY adv_addr, sniffer_addr, datetime
