WITH scores AS (
  SELECT adv_addr, sniffer_addr, ws_us, avg(rssi::DOUBLE) AS mean_score, median(rssi::DOUBLE) AS median_score
  FROM (SELECT *, epoch_us(datetime) - ((epoch_us(datetime) % 10000000) + 10000000) % 10000000 AS ws_us FROM sniffer_readings WHERE starts_with(adv_addr, '18:7a:93:') AND starts_with(sniffer_addr, 'b8:27:eb:'))
  GROUP BY adv_addr, sniffer_addr, ws_us),
by_mean AS (SELECT adv_addr, ws_us, sniffer_addr FROM scores
  QUALIFY row_number() OVER (PARTITION BY adv_addr, ws_us ORDER BY mean_score DESC, sniffer_addr) = 1),
by_median AS (SELECT adv_addr, ws_us, sniffer_addr FROM scores
  QUALIFY row_number() OVER (PARTITION BY adv_addr, ws_us ORDER BY median_score DESC, sniffer_addr) = 1)
SELECT a.adv_addr, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(a.ws_us + 9999000) AS datetime,
       a.sniffer_addr AS mean_sniffer_addr, b.sniffer_addr AS median_sniffer_addr
FROM by_mean a JOIN by_median b USING (adv_addr, ws_us)
WHERE a.sniffer_addr <> b.sniffer_addr
