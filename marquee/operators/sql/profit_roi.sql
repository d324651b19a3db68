-- Per film: profit, ROI and franchise type.
SELECT id, revenue_musd - budget_musd AS profit_musd,
       CASE WHEN budget_musd > 0 THEN (revenue_musd - budget_musd) / budget_musd * 100 END AS roi_percent,
       CASE WHEN belongs_to_collection IS NOT NULL THEN 'Franchise' ELSE 'Standalone' END AS type
FROM film_catalogue
