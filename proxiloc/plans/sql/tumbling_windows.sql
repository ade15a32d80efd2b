SELECT rssi, adv_addr, adv_constructor, sniffer_addr, datetime, publish_ts,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws_us) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws_us + 10000000) AS window_end
FROM (SELECT *, epoch_us(datetime) - ((epoch_us(datetime) % 10000000) + 10000000) % 10000000 AS ws_us
      FROM sniffer_readings)
