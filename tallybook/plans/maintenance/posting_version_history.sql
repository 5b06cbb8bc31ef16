WITH counting AS (
    SELECT *
    FROM ledger_corrections
    WHERE trx_id IS NOT NULL AND change_kind IN ('U', 'D')
    QUALIFY row_number() OVER (PARTITION BY trx_id, corrected_at ORDER BY correction_id DESC) = 1
),
versions AS (
    SELECT trx_id, correction_id, corrected_at AS valid_from, trx_dt, trx_iso_cntry_cd, dist_id, bal_type_id, bal_amt
    FROM counting
    WHERE change_kind = 'U'
    UNION ALL
    SELECT trx_id, NULL, loaded_at, trx_dt, trx_iso_cntry_cd, dist_id, bal_type_id, bal_amt
    FROM ledger l
    WHERE NOT EXISTS (SELECT 1 FROM counting c WHERE c.trx_id = l.trx_id AND c.corrected_at <= l.loaded_at)
)
SELECT v.trx_id, v.correction_id, v.valid_from, c.corrected_at AS valid_to, c.change_kind AS ended_by,
       v.trx_dt, v.trx_iso_cntry_cd, v.dist_id, v.bal_type_id, v.bal_amt
FROM versions v ASOF LEFT JOIN counting c ON v.trx_id = c.trx_id AND v.valid_from < c.corrected_at
