WITH placed AS (
    SELECT DISTINCT adv_addr, sniffer_addr, (epoch_us(datetime) - ((epoch_us(datetime) % 10000000) + 10000000) % 10000000) // 10000000 AS w
    FROM location_history
), together AS (
    SELECT DISTINCT a.adv_addr AS adv_addr_a, b.adv_addr AS adv_addr_b, a.w, CAST(make_timestamp(a.w * 10000000) AS DATE) AS day
    FROM placed a JOIN placed b ON a.sniffer_addr = b.sniffer_addr AND a.w = b.w AND a.adv_addr < b.adv_addr
), runs AS (
    SELECT *, w - row_number() OVER (PARTITION BY adv_addr_a, adv_addr_b, day ORDER BY w) AS run FROM together
), lengths AS (
    SELECT adv_addr_a, adv_addr_b, day, run, count(*) AS n FROM runs GROUP BY ALL
)
SELECT adv_addr_a, adv_addr_b, day, CAST(10 * sum(n) AS BIGINT) AS seconds_together, CAST(10 * max(n) AS BIGINT) AS longest_seconds
FROM lengths GROUP BY adv_addr_a, adv_addr_b, day
