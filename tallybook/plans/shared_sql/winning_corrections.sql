-- The correction that takes effect for each posting.
SELECT *
FROM ledger_corrections
WHERE trx_id IS NOT NULL AND change_kind IN ('U', 'D')
QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY corrected_at DESC, correction_id DESC) = 1
