-- The windows of every valid item. A window that is asked for twice is here twice.
SELECT kind, owner, form, freq, start::INT AS lo_month, (start + months - 1)::INT AS hi_month,
       CASE freq WHEN 'month' THEN printf('%04dM%02d', start // 12, start % 12 + 1)
                 ELSE printf('%04dQ%d', start // 12, start % 12 // 3 + 1) END AS period
FROM (SELECT *, unnest(generate_series(lo_month, hi_month, months)) AS start FROM range_items WHERE form = 'each')
UNION ALL
SELECT kind, owner, form, freq, lo_month, hi_month,
       CASE WHEN first_period = last_period THEN first_period ELSE first_period || '..' || last_period END
FROM range_items
WHERE form IN ('single', 'span')
