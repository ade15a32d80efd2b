SELECT sniffer_addr,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(epoch_us(publish_ts) - ((epoch_us(publish_ts) % 3600000000) + 3600000000) % 3600000000) AS bucket_start,
       count(*) AS n,
       median(lag_ms::DOUBLE) AS median_lag_ms,
       min(lag_ms) AS min_lag_ms,
       max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms < 0) AS n_ahead
FROM (SELECT *, epoch_us(publish_ts) // 1000 - epoch_us(datetime) // 1000 AS lag_ms
      FROM sniffer_readings WHERE publish_ts IS NOT NULL)
GROUP BY ALL
