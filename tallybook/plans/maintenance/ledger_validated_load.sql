SELECT coalesce(month, 'quarantine') AS destination,
       count(*) AS row_count, count(*) - count(amount) AS null_amounts, coalesce(sum(amount), 0) AS amount_sum
FROM postings
GROUP BY ALL
