-- Films with budget and revenue, their profit and the break-even extent.
SELECT id, title, budget_musd, revenue_musd, revenue_musd - budget_musd AS profit_musd,
       greatest(max(budget_musd) OVER (), max(revenue_musd) OVER ()) AS break_even_max
FROM film_catalogue WHERE title IS NOT NULL AND budget_musd IS NOT NULL AND revenue_musd IS NOT NULL
