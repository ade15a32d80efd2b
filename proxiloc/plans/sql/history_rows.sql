SELECT adv_addr, sniffer_addr, datetime,
       (DATE '1970-01-01' + CAST(floor(epoch_us(datetime) / 86400000000) AS INTEGER)) AS date
FROM location_history
