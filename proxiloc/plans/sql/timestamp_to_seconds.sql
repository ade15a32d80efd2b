SELECT adv_addr, sniffer_addr, datetime, (epoch_us(datetime) // 1000) / 1000.0 AS seconds
FROM location_history
