-- Supplier base by country: count, mean lead time, quality, on-time delivery and parsed tariff.
WITH parsed AS (
    SELECT *, regexp_replace(tariff_exposure, '^\s+|\s+$', '', 'g') AS t,
           regexp_full_match(regexp_replace(tariff_exposure, '^\s+|\s+$', '', 'g'), '([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS ok
    FROM supplier_master
), grouped AS (
    SELECT country_of_origin, count(*) AS suppliers,
           sum(lead_time_days) AS lead_s, count(lead_time_days) AS lead_n,
           sum(quality_score) AS q_s, count(quality_score) AS q_n,
           sum(on_time_delivery_pct) AS o_s, count(on_time_delivery_pct) AS o_n,
           sum(CASE WHEN ok THEN CAST(t AS DECIMAL(20,6)) END) AS t_s, count(CASE WHEN ok THEN 1 END) AS t_n,
           count(*) FILTER (WHERE tariff_exposure IS NOT NULL AND NOT coalesce(ok, FALSE)) AS unparsed
    FROM parsed GROUP BY country_of_origin
)
SELECT country_of_origin, CAST(suppliers AS BIGINT) AS suppliers,
       CAST(CASE WHEN lead_n > 0 THEN sign(lead_s) * CAST((2 * abs(CAST(lead_s AS HUGEINT)) * 100 + lead_n) // (2 * lead_n) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_lead_days,
       CAST(CASE WHEN q_n > 0 THEN sign(q_s) * CAST((2 * abs(CAST(q_s * 10000 AS HUGEINT)) * 100 + 10000 * q_n) // (2 * 10000 * q_n) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_quality,
       CAST(CASE WHEN o_n > 0 THEN sign(o_s) * CAST((2 * abs(CAST(o_s * 10000 AS HUGEINT)) * 100 + 10000 * o_n) // (2 * 10000 * o_n) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_on_time_pct,
       CAST(CASE WHEN t_n > 0 THEN sign(t_s) * CAST((2 * abs(CAST(t_s * 1000000 AS HUGEINT)) * 100 + 1000000 * t_n) // (2 * 1000000 * t_n) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_tariff_pct,
       CAST(unparsed AS BIGINT) AS unparsed_tariffs
FROM grouped
