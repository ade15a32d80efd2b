SELECT adv_addr, sniffer_addr, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws_us) AS window_start, CASE WHEN count(*) % 2 = 0 THEN median(rssi::DOUBLE) ELSE max(rssi::DOUBLE) / 2 END AS score, count(*) AS n
FROM (SELECT *, epoch_us(datetime) - ((epoch_us(datetime) % 10000000) + 10000000) % 10000000 AS ws_us FROM sniffer_readings WHERE starts_with(adv_addr, '18:7a:93:') AND starts_with(sniffer_addr, 'b8:27:eb:'))
GROUP BY adv_addr, sniffer_addr, ws_us
