-- Two more decimals let the medians be taken without rounding.
WITH monthly AS (
    SELECT trx_iso_cntry_cd, dist_id, bal_type_id, month AS period, coalesce(sum(amount), 0) AS exact_total,
           median(exact_total::DECIMAL(36, 8)) OVER account AS middle
    FROM postings
    WHERE month BETWEEN '2016M01' AND '2018M10'
    GROUP BY trx_iso_cntry_cd, dist_id, bal_type_id, month
    WINDOW account AS (PARTITION BY trx_iso_cntry_cd, dist_id, bal_type_id)
    QUALIFY count(*) OVER account >= 12
), measured AS (
    SELECT *, abs(exact_total::DECIMAL(36, 8) - middle) AS distance,
           median(distance) OVER (PARTITION BY trx_iso_cntry_cd, dist_id, bal_type_id) AS usual_distance
    FROM monthly
)
SELECT trx_iso_cntry_cd, dist_id, bal_type_id, period, exact_total, middle::DOUBLE AS median_total, usual_distance::DOUBLE AS spread
FROM measured
WHERE usual_distance > 0 AND distance > 10 * usual_distance
