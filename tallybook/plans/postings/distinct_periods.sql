SELECT 'month' AS freq, month AS period, count(*) AS row_count FROM postings WHERE trx_date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'quarter', quarter, count(*) FROM postings WHERE trx_date IS NOT NULL GROUP BY ALL
