-- uses: profits_at_leads
SELECT * EXCLUDE (lead_days) FROM profits_at_leads WHERE lead_days = 14 ORDER BY delivery_date
