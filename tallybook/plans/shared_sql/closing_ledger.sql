-- The rows that those corrections put in place.
SELECT * FROM closing_corrections WHERE change_kind = 'U'
