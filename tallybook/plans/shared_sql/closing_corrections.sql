-- The correction in force for each posting when the third quarter of 2018 closed.
SELECT *
FROM ledger_corrections
WHERE trx_id IS NOT NULL AND change_kind IN ('U', 'D') AND corrected_at < TIMESTAMP '2018-10-06'
QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY corrected_at DESC, correction_id DESC) = 1
