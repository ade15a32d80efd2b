WITH scores AS (
  SELECT adv_addr, sniffer_addr, ws_us, avg(rssi::DOUBLE) AS score, count(*) AS n
  FROM (SELECT *, epoch_us(datetime) - ((epoch_us(datetime) % 10000000) + 10000000) % 10000000 AS ws_us
        FROM sniffer_readings
        WHERE starts_with(adv_addr, '18:7a:93:') AND starts_with(sniffer_addr, 'b8:27:eb:'))
  GROUP BY adv_addr, sniffer_addr, ws_us),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY adv_addr, ws_us ORDER BY score DESC, sniffer_addr) AS rk,
         count(*) OVER (PARTITION BY adv_addr, ws_us) AS n_sniffers
  FROM scores)
SELECT a.adv_addr, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(a.ws_us + 9999000) AS datetime,
       a.sniffer_addr, a.score, a.n, b.sniffer_addr AS runner_up_sniffer_addr, b.score AS runner_up_score,
       a.score - b.score AS margin, a.n_sniffers
FROM ranked a LEFT JOIN ranked b ON a.adv_addr = b.adv_addr AND a.ws_us = b.ws_us AND b.rk = 2
WHERE a.rk = 1
