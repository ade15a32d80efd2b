SELECT rssi, adv_addr, adv_constructor, sniffer_addr, datetime, publish_ts
FROM sniffer_readings
WHERE starts_with(adv_addr, '18:7a:93:') AND starts_with(sniffer_addr, 'b8:27:eb:')
