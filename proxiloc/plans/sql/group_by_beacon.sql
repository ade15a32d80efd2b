SELECT adv_addr, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws_us) AS window_start,
       count(*) AS n_readings, count(DISTINCT sniffer_addr) AS n_sniffers
FROM (SELECT *, epoch_us(datetime) - ((epoch_us(datetime) % 10000000) + 10000000) % 10000000 AS ws_us FROM sniffer_readings WHERE starts_with(adv_addr, '18:7a:93:') AND starts_with(sniffer_addr, 'b8:27:eb:'))
GROUP BY adv_addr, ws_us
