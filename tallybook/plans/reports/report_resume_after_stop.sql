SELECT quarter AS period, 'BAL_all_QUARTER-' || quarter || '_11.15.2018-060000.000' AS report,
       count(*) AS line_count, coalesce(sum(total), 0) AS sum_of_totals
FROM (
    SELECT quarter, round_even(sum(amount), 2) AS total
    FROM postings
    WHERE trx_date IS NOT NULL
    GROUP BY quarter, trx_iso_cntry_cd, dist_id, bal_type_id
)
GROUP BY ALL
