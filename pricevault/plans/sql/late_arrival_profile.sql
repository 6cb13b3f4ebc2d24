WITH t AS (
    SELECT DISTINCT tick_id, observed_at, ingested_at FROM price_ticks WHERE observed_at IS NOT NULL
), l AS (
    SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, epoch_us(ingested_at) - epoch_us(observed_at) AS us FROM t
)
SELECT day,
       CASE WHEN us < 60000000 THEN 'lt_1m' WHEN us < 3600000000 THEN '1m_1h'
            WHEN us < 86400000000 THEN '1h_24h' ELSE 'ge_24h' END AS bucket,
       count(*) AS ticks, CAST(max(floor(us / 1000000)) AS BIGINT) AS max_lateness_s
FROM l GROUP BY 1, 2
