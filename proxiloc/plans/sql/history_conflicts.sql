SELECT adv_addr, datetime, list_sort(list(DISTINCT sniffer_addr)) AS sniffers, count(*) AS n_rows
FROM location_history
GROUP BY adv_addr, datetime
HAVING count(DISTINCT sniffer_addr) >= 2
