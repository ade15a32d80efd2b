SELECT rssi, adv_addr, sniffer_addr, datetime, publish_ts,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws_us + 10000000) AS window_end
FROM (SELECT *, epoch_us(datetime) - ((epoch_us(datetime) % 10000000) + 10000000) % 10000000 AS ws_us
      FROM sniffer_readings
      WHERE starts_with(adv_addr, '18:7a:93:') AND starts_with(sniffer_addr, 'b8:27:eb:'))
WHERE publish_ts IS NOT NULL AND epoch_us(publish_ts) >= ws_us + 10000000 + 10000000
